SELECT provider_id, CAST(date_trunc('month', service_date) AS TIMESTAMP) AS service_month,
       count(claim_id) AS claim_count, sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid
FROM fact_claims GROUP BY 1, 2
