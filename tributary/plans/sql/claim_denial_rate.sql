SELECT count(*) AS claims, count(*) FILTER (WHERE claim_status = 'denied') AS denied_claims,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE claim_status = 'denied'))::DOUBLE / count(*) END AS denial_rate
FROM fact_claims
