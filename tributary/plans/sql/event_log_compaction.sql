(SELECT 'patients' AS entity, patient_id AS entity_key, event_ts, coalesce(op IN ('d', 'D'), false) AS is_delete,
       CASE WHEN NOT coalesce(op IN ('d', 'D'), false) THEN status END AS status
FROM patients_cdc
WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY patient_id, event_ts ORDER BY coalesce(op IN ('d', 'D'), false) DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST, zip_code DESC NULLS LAST, insurance_plan DESC NULLS LAST, status DESC NULLS LAST) = 1)
UNION ALL
(SELECT 'providers' AS entity, provider_id AS entity_key, event_ts, coalesce(op IN ('d', 'D'), false) AS is_delete,
       CASE WHEN NOT coalesce(op IN ('d', 'D'), false) THEN status END AS status
FROM providers_cdc
WHERE provider_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_id, event_ts ORDER BY coalesce(op IN ('d', 'D'), false) DESC, npi DESC NULLS LAST, full_name DESC NULLS LAST, specialty DESC NULLS LAST, facility DESC NULLS LAST, status DESC NULLS LAST) = 1)
UNION ALL
(SELECT 'claims' AS entity, claim_id AS entity_key, event_ts, coalesce(op IN ('d', 'D'), false) AS is_delete,
       CASE WHEN NOT coalesce(op IN ('d', 'D'), false) THEN claim_status END AS status
FROM claims_cdc
WHERE claim_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id, event_ts ORDER BY coalesce(op IN ('d', 'D'), false) DESC, patient_id DESC NULLS LAST, provider_id DESC NULLS LAST, service_date DESC NULLS LAST, icd10_primary DESC NULLS LAST, cpt_primary DESC NULLS LAST, billed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST, claim_status DESC NULLS LAST) = 1)
