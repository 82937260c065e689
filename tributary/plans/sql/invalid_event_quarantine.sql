SELECT 'patients' AS entity, _file_id AS file_id, op, event_ts, patient_id AS entity_key,
       CASE WHEN patient_id IS NULL AND event_ts IS NULL THEN 'missing_both'
            WHEN patient_id IS NULL THEN 'missing_key' ELSE 'missing_sequence' END AS reason
FROM patients_cdc WHERE patient_id IS NULL OR event_ts IS NULL
UNION ALL
SELECT 'providers', _file_id, op, event_ts, provider_id,
       CASE WHEN provider_id IS NULL AND event_ts IS NULL THEN 'missing_both'
            WHEN provider_id IS NULL THEN 'missing_key' ELSE 'missing_sequence' END
FROM providers_cdc WHERE provider_id IS NULL OR event_ts IS NULL
UNION ALL
SELECT 'claims', _file_id, op, event_ts, claim_id,
       CASE WHEN claim_id IS NULL AND event_ts IS NULL THEN 'missing_both'
            WHEN claim_id IS NULL THEN 'missing_key' ELSE 'missing_sequence' END
FROM claims_cdc WHERE claim_id IS NULL OR event_ts IS NULL
