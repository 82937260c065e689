SELECT claim_status, count(*) AS claim_count, round(sum(billed_amount), 2) AS total_billed,
       round(sum(paid_amount), 2) AS total_paid, round(avg(billed_amount), 2) AS avg_billed
FROM fact_claims GROUP BY claim_status
