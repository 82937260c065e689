SELECT claim_status, total_billed, total_paid FROM gold_claim_kpis
