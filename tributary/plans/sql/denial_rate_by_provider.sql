SELECT provider_id, count(*) AS claims, count(*) FILTER (WHERE claim_status = 'denied') AS denied_claims,
       (count(*) FILTER (WHERE claim_status = 'denied'))::DOUBLE / count(*) AS denial_rate
FROM fact_claims GROUP BY provider_id
