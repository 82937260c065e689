-- Patient history: one event per key and event_ts, then a version starts at a non-delete
-- event that is first, follows a delete or changes a tracked column, and ends at the next
-- start or delete.  Each version row is its last event.
WITH ev AS (
  SELECT * FROM (
    SELECT patient_id, event_ts, coalesce(op IN ('d', 'D'), false) AS is_delete,
           first_name, last_name, gender, zip_code, insurance_plan, status,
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
      OR first_name IS DISTINCT FROM lag(first_name) OVER w
      OR last_name IS DISTINCT FROM lag(last_name) OVER w
      OR zip_code IS DISTINCT FROM lag(zip_code) OVER w
      OR insurance_plan IS DISTINCT FROM lag(insurance_plan) OVER w
      OR status IS DISTINCT FROM lag(status) OVER w AS boundary,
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
SELECT patient_id, first_name, last_name, gender, zip_code, insurance_plan, status, event_ts,
       start_ts AS __START_AT, next_ts AS __END_AT
FROM scanned
WHERE NOT is_delete AND (next_ts IS NULL OR next_boundary)
