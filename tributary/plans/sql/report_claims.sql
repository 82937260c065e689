SELECT claim_id, patient_id, provider_id, service_date, event_ts, icd10_primary, cpt_primary,
       claim_status, billed_amount, paid_amount
FROM fact_claims
