SELECT CAST(date_trunc('month', service_date) AS TIMESTAMP) AS month, sum(billed_amount) AS total_billed
FROM fact_claims GROUP BY 1 ORDER BY 1 NULLS FIRST
