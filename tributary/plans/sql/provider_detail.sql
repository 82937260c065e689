SELECT full_name, specialty, facility, claim_count, total_billed, total_paid FROM gold_claims_by_provider
