-- Claim status history: only claim_status opens a version; every event kept with its flags.
WITH ev AS (
  SELECT * FROM (
    SELECT claim_id, event_ts, coalesce(op IN ('d', 'D'), false) AS is_delete,
           claim_status, billed_amount, paid_amount,
           row_number() OVER (
             PARTITION BY claim_id, event_ts
             ORDER BY coalesce(op IN ('d', 'D'), false) DESC,
                      patient_id DESC NULLS LAST, provider_id DESC NULLS LAST,
                      service_date DESC NULLS LAST, icd10_primary DESC NULLS LAST,
                      cpt_primary DESC NULLS LAST, billed_amount DESC NULLS LAST,
                      paid_amount DESC NULLS LAST, claim_status DESC NULLS LAST) AS rn
    FROM claims_cdc
    WHERE claim_id IS NOT NULL AND event_ts IS NOT NULL
  ) AS t WHERE rn = 1
), flagged AS (
  SELECT *,
    lag(event_ts) OVER w IS NULL OR is_delete OR coalesce(lag(is_delete) OVER w, false)
      OR claim_status IS DISTINCT FROM lag(claim_status) OVER w AS boundary,
    lag(is_delete) OVER w AS prev_delete,
    lag(claim_status) OVER w AS prev_status,
    lead(event_ts) OVER w AS next_ts
  FROM ev
  WINDOW w AS (PARTITION BY claim_id ORDER BY event_ts)
)
SELECT *,
  max(CASE WHEN boundary THEN event_ts END) OVER (
    PARTITION BY claim_id ORDER BY event_ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_ts,
  lead(boundary) OVER (PARTITION BY claim_id ORDER BY event_ts) AS next_boundary
FROM flagged
