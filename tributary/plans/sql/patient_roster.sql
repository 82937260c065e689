SELECT patient_id, first_name, last_name, zip_code, insurance_plan, status, valid_from
FROM gold_patients_current
