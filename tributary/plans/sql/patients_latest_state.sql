-- Latest state of each live patient (type 1 over the patient feed).
SELECT patient_id, first_name, last_name, gender, zip_code, insurance_plan, status, event_ts
FROM (
  SELECT *,
    row_number() OVER (
      PARTITION BY patient_id
      ORDER BY event_ts DESC, coalesce(op IN ('d', 'D'), false) DESC,
               first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST,
               zip_code DESC NULLS LAST, insurance_plan DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM patients_cdc
  WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL
) AS ranked
WHERE rn = 1 AND NOT coalesce(op IN ('d', 'D'), false)
