SELECT patient_id, first_name, last_name, gender, zip_code, insurance_plan, status
FROM dim_patients
WHERE __START_AT <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2024-07-01 00:00:00+00' < __END_AT)
