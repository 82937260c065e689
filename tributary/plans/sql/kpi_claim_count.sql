SELECT count(claim_id) AS claim_count FROM fact_claims
