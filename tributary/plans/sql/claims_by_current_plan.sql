SELECT p.insurance_plan, count(*) AS claim_count, round(sum(f.billed_amount), 2) AS total_billed,
       round(sum(f.paid_amount), 2) AS total_paid
FROM fact_claims f
LEFT JOIN (SELECT * FROM dim_patients WHERE __END_AT IS NULL) p ON f.patient_id = p.patient_id
GROUP BY p.insurance_plan
