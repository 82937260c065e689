SELECT patient_id, first_name, last_name, gender, zip_code, insurance_plan, status,
       __START_AT AS valid_from
FROM dim_patients WHERE __END_AT IS NULL
