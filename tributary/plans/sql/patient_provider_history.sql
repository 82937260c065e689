WITH pairs AS (
-- Cut each relationship's time at every bound of either history, then look up both versions at the start of each period.
  SELECT DISTINCT patient_id, provider_id FROM fact_claims WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL
), cuts AS (
  SELECT p.patient_id, p.provider_id, unnest([d.__START_AT, d.__END_AT]) AS edge FROM pairs p JOIN dim_patients d ON d.patient_id = p.patient_id
  UNION
  SELECT p.patient_id, p.provider_id, unnest([d.__START_AT, d.__END_AT]) AS edge FROM pairs p JOIN dim_providers d ON d.provider_id = p.provider_id
), periods AS (
  SELECT patient_id, provider_id, edge AS valid_from, lead(edge) OVER (PARTITION BY patient_id, provider_id ORDER BY edge) AS valid_to
  FROM cuts WHERE edge IS NOT NULL
)
SELECT c.patient_id, c.provider_id, c.valid_from, c.valid_to, a.insurance_plan, a.zip_code, b.specialty, b.facility
FROM periods c
LEFT JOIN dim_patients a ON a.patient_id = c.patient_id AND a.__START_AT <= c.valid_from AND (a.__END_AT IS NULL OR a.__END_AT > c.valid_from)
LEFT JOIN dim_providers b ON b.provider_id = c.provider_id AND b.__START_AT <= c.valid_from AND (b.__END_AT IS NULL OR b.__END_AT > c.valid_from)
WHERE a.patient_id IS NOT NULL OR b.provider_id IS NOT NULL
