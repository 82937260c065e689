-- Current members and ended plan spells per insurance plan.
WITH spells AS (
WITH ev AS (
  SELECT * FROM (
    SELECT patient_id, event_ts, coalesce(op IN ('d', 'D'), false) AS is_delete, insurance_plan,
           row_number() OVER (
             PARTITION BY patient_id, event_ts
             ORDER BY coalesce(op IN ('d', 'D'), false) DESC,
                      first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST,
                      zip_code DESC NULLS LAST, insurance_plan DESC NULLS LAST,
                      status DESC NULLS LAST) AS rn
    FROM patients_cdc
    WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL
  ) AS t WHERE rn = 1
), flagged AS (
  SELECT *,
    lag(event_ts) OVER w IS NULL OR is_delete OR coalesce(lag(is_delete) OVER w, false)
      OR insurance_plan IS DISTINCT FROM lag(insurance_plan) OVER w AS boundary,
    lead(event_ts) OVER w AS next_ts
  FROM ev
  WINDOW w AS (PARTITION BY patient_id ORDER BY event_ts)
), scanned AS (
  SELECT *,
    max(CASE WHEN boundary THEN event_ts END) OVER (
      PARTITION BY patient_id ORDER BY event_ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_ts,
    lead(boundary) OVER (PARTITION BY patient_id ORDER BY event_ts) AS next_boundary
  FROM flagged
)
SELECT patient_id, insurance_plan, start_ts AS valid_from, next_ts AS valid_to,
       next_ts IS NULL AS is_current
FROM scanned
WHERE NOT is_delete AND (next_ts IS NULL OR next_boundary)
)
SELECT insurance_plan, count(*) FILTER (WHERE valid_to IS NULL) AS current_members,
       count(*) FILTER (WHERE valid_to IS NOT NULL) AS ended_spells,
       avg((epoch_us(valid_to) - epoch_us(valid_from)) / 86400000000.0)
         FILTER (WHERE valid_to IS NOT NULL) AS avg_ended_spell_days
FROM spells GROUP BY insurance_plan
