SELECT claim_status, claim_count FROM gold_claim_kpis
