SELECT f.claim_id, f.provider_id, f.service_date, p.full_name, p.specialty, p.facility
FROM fact_claims f
LEFT JOIN dim_providers p
  ON f.provider_id = p.provider_id
 AND p.__START_AT <= timezone('UTC', CAST(f.service_date AS TIMESTAMP))
 AND (p.__END_AT IS NULL OR timezone('UTC', CAST(f.service_date AS TIMESTAMP)) < p.__END_AT)
