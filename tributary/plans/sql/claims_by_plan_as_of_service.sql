SELECT p.insurance_plan, count(*) AS claim_count, round(sum(f.billed_amount), 2) AS total_billed,
       round(sum(f.paid_amount), 2) AS total_paid
FROM fact_claims f
LEFT JOIN dim_patients p
  ON f.patient_id = p.patient_id
 AND p.__START_AT <= timezone('UTC', CAST(f.service_date AS TIMESTAMP))
 AND (p.__END_AT IS NULL OR timezone('UTC', CAST(f.service_date AS TIMESTAMP)) < p.__END_AT)
GROUP BY p.insurance_plan
