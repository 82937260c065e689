WITH s1 AS (
  SELECT * FROM dim_patients
  WHERE __START_AT <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    AND (__END_AT IS NULL OR TIMESTAMPTZ '2024-01-01 00:00:00+00' < __END_AT)
), s2 AS (
  SELECT * FROM dim_patients
  WHERE __START_AT <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    AND (__END_AT IS NULL OR TIMESTAMPTZ '2024-07-01 00:00:00+00' < __END_AT)
)
SELECT coalesce(s1.patient_id, s2.patient_id) AS patient_id,
       CASE WHEN s1.patient_id IS NULL THEN 'added' WHEN s2.patient_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM s1 FULL OUTER JOIN s2 ON s1.patient_id = s2.patient_id
WHERE s1.patient_id IS NULL OR s2.patient_id IS NULL
   OR s1.first_name IS DISTINCT FROM s2.first_name OR s1.last_name IS DISTINCT FROM s2.last_name
   OR s1.gender IS DISTINCT FROM s2.gender OR s1.zip_code IS DISTINCT FROM s2.zip_code
   OR s1.insurance_plan IS DISTINCT FROM s2.insurance_plan OR s1.status IS DISTINCT FROM s2.status
