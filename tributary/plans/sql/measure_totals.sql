SELECT (SELECT count(claim_id) FROM fact_claims) AS claim_count,
       (SELECT sum(billed_amount) FROM fact_claims) AS total_billed,
       (SELECT sum(paid_amount) FROM fact_claims) AS total_paid,
       (SELECT count(patient_id) FROM gold_patients_current) AS active_patients
