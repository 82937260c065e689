SELECT count(*) FILTER (WHERE status = 'active') AS active_patients FROM gold_patients_current
