SELECT full_name, total_billed, total_paid FROM gold_claims_by_provider
