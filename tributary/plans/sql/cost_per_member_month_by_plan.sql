WITH member_counts AS (
  SELECT CAST(m AS DATE) AS service_month, insurance_plan, count(*) AS members
  FROM dim_patients
  JOIN generate_series(TIMESTAMPTZ '2023-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-01 00:00:00+00', INTERVAL 1 MONTH) AS months(m)
    ON __START_AT < m + INTERVAL 1 MONTH AND (__END_AT IS NULL OR __END_AT >= m + INTERVAL 1 MONTH)
  GROUP BY ALL
), dated_claims AS (
  SELECT patient_id, paid_amount, CAST(date_trunc('month', service_date) AS TIMESTAMPTZ) AS m
  FROM fact_claims
), claim_totals AS (
  SELECT CAST(m AS DATE) AS service_month, insurance_plan, count(*) AS claim_count, sum(c.paid_amount) AS total_paid
  FROM dated_claims c
  LEFT JOIN dim_patients p
    ON p.patient_id = c.patient_id
   AND __START_AT < m + INTERVAL 1 MONTH AND (__END_AT IS NULL OR __END_AT >= m + INTERVAL 1 MONTH)
  GROUP BY ALL
), combined AS (
  SELECT service_month, insurance_plan, members, 0 AS claim_count, NULL AS total_paid FROM member_counts
  UNION ALL
  SELECT service_month, insurance_plan, 0, claim_count, total_paid FROM claim_totals
)
SELECT service_month, insurance_plan, sum(members) AS members, sum(claim_count) AS claim_count,
       coalesce(sum(total_paid), 0) AS total_paid,
       coalesce(sum(total_paid), 0) / nullif(sum(members), 0) AS paid_per_member
FROM combined
GROUP BY ALL
