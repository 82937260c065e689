SELECT * FROM gold_claim_kpis
