SELECT * FROM gold_patients_current
