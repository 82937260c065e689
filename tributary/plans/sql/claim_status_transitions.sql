SELECT prev_status AS from_status, claim_status AS to_status, count(*) AS transitions
FROM claim_status_versions
WHERE boundary AND NOT is_delete AND prev_delete IS NOT NULL AND NOT prev_delete
GROUP BY ALL
