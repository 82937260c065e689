SELECT CAST(date_trunc('month', service_date) AS TIMESTAMP) AS month, sum(paid_amount) AS total_paid
FROM fact_claims GROUP BY 1 ORDER BY 1 NULLS FIRST
