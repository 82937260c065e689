SELECT f.claim_id, f.patient_id, f.provider_id, p.patient_id IS NULL AS missing_patient,
       d.provider_id IS NULL AS missing_provider
FROM fact_claims f
LEFT JOIN (SELECT patient_id FROM dim_patients WHERE __END_AT IS NULL) p ON f.patient_id = p.patient_id
LEFT JOIN (SELECT provider_id FROM dim_providers WHERE __END_AT IS NULL) d ON f.provider_id = d.provider_id
WHERE p.patient_id IS NULL OR d.provider_id IS NULL
