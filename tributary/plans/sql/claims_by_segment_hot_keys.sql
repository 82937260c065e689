WITH per_month AS (
  SELECT provider_id, CAST(date_trunc('month', service_date) AS TIMESTAMP) AS service_month, count(*) AS claim_count
  FROM fact_claims
  GROUP BY ALL
), per_provider AS (
  SELECT provider_id, count(*) AS provider_claims, rank() OVER (ORDER BY count(*) DESC) AS provider_rank
  FROM fact_claims
  GROUP BY provider_id
)
SELECT m.provider_id, service_month, claim_count, provider_claims,
       claim_count / provider_claims AS month_share,
       provider_claims / (SELECT count(*) FROM fact_claims) AS provider_share,
       provider_rank
FROM per_month m JOIN per_provider p ON m.provider_id IS NOT DISTINCT FROM p.provider_id
