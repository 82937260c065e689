SELECT CAST(date_trunc('month', service_date) AS TIMESTAMP) AS service_month, claim_status,
       count(*) AS claims, round(sum(billed_amount), 2) AS billed, round(sum(paid_amount), 2) AS paid
FROM fact_claims GROUP BY 1, 2
