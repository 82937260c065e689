SELECT * FROM gold_patient_insurance_changes ORDER BY patient_id, valid_from
