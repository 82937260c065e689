SELECT * FROM gold_claims_by_provider
