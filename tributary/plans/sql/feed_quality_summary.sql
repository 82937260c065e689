SELECT 'patients' AS entity, count(*) AS rows,
       count(*) FILTER (WHERE patient_id IS NULL OR event_ts IS NULL) AS invalid_rows,
       count(*) FILTER (WHERE op IN ('d', 'D')) AS delete_rows,
       count(*) FILTER (WHERE op IS NULL OR op NOT IN ('c', 'u', 'd', 'D')) AS other_op_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_file_id) FROM patients_cdc)) AS repeated_rows,
       0::BIGINT AS rescued_rows
FROM patients_cdc
UNION ALL
SELECT 'providers', count(*),
       count(*) FILTER (WHERE provider_id IS NULL OR event_ts IS NULL),
       count(*) FILTER (WHERE op IN ('d', 'D')),
       count(*) FILTER (WHERE op IS NULL OR op NOT IN ('c', 'u', 'd', 'D')),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_file_id) FROM providers_cdc)),
       0::BIGINT
FROM providers_cdc
UNION ALL
SELECT 'claims', count(*),
       count(*) FILTER (WHERE claim_id IS NULL OR event_ts IS NULL),
       count(*) FILTER (WHERE op IN ('d', 'D')),
       count(*) FILTER (WHERE op IS NULL OR op NOT IN ('c', 'u', 'd', 'D')),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (_file_id) FROM claims_cdc)),
       count(*) FILTER (WHERE _rescued_data IS NOT NULL)
FROM claims_cdc
