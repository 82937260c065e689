SELECT count(patient_id) AS patients FROM gold_patients_current
