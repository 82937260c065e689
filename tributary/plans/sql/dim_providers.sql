-- Provider history: as for patients, tracking full_name, specialty, facility and status.
WITH ev AS (
  SELECT * FROM (
    SELECT provider_id, event_ts, coalesce(op IN ('d', 'D'), false) AS is_delete,
           npi, full_name, specialty, facility, status,
           row_number() OVER (
             PARTITION BY provider_id, event_ts
             ORDER BY coalesce(op IN ('d', 'D'), false) DESC,
                      npi DESC NULLS LAST, full_name DESC NULLS LAST, specialty DESC NULLS LAST,
                      facility DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM providers_cdc
    WHERE provider_id IS NOT NULL AND event_ts IS NOT NULL
  ) AS t WHERE rn = 1
), flagged AS (
  SELECT *,
    lag(event_ts) OVER w IS NULL OR is_delete OR coalesce(lag(is_delete) OVER w, false)
      OR full_name IS DISTINCT FROM lag(full_name) OVER w
      OR specialty IS DISTINCT FROM lag(specialty) OVER w
      OR facility IS DISTINCT FROM lag(facility) OVER w
      OR status IS DISTINCT FROM lag(status) OVER w AS boundary,
    lead(event_ts) OVER w AS next_ts
  FROM ev
  WINDOW w AS (PARTITION BY provider_id ORDER BY event_ts)
), scanned AS (
  SELECT *,
    max(CASE WHEN boundary THEN event_ts END) OVER (
      PARTITION BY provider_id ORDER BY event_ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_ts,
    lead(boundary) OVER (PARTITION BY provider_id ORDER BY event_ts) AS next_boundary
  FROM flagged
)
SELECT provider_id, npi, full_name, specialty, facility, status, event_ts,
       start_ts AS __START_AT, next_ts AS __END_AT
FROM scanned
WHERE NOT is_delete AND (next_ts IS NULL OR next_boundary)
