WITH versions AS (
  SELECT claim_id, claim_status, start_ts AS valid_from
  FROM claim_status_versions
  WHERE NOT is_delete AND (next_ts IS NULL OR next_boundary)
), per_claim AS (
  SELECT claim_id, min(valid_from) AS opened,
         min(valid_from) FILTER (WHERE claim_status = 'paid') AS paid
  FROM versions GROUP BY claim_id
)
SELECT f.provider_id, count(*) AS claims, count(p.paid) AS paid_claims,
       avg((epoch_us(p.paid) - epoch_us(p.opened)) / 86400000000.0) AS avg_days_to_payment,
       max((epoch_us(p.paid) - epoch_us(p.opened)) / 86400000000.0) AS max_days_to_payment
FROM fact_claims f LEFT JOIN per_claim p ON f.claim_id = p.claim_id
GROUP BY f.provider_id
