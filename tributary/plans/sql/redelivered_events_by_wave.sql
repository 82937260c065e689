-- Copies of an event (all columns but _file_id equal, nulls equal) after the first by (wave, file).
WITH p AS (
  SELECT d.wave, row_number() OVER (
           PARTITION BY f.op, f.event_ts, f.patient_id, f.first_name, f.last_name, f.gender,
                        f.zip_code, f.insurance_plan, f.status
           ORDER BY d.wave, f._file_id) AS copy_no
  FROM patients_cdc f JOIN deliveries d ON f._file_id = d.file_id
), v AS (
  SELECT d.wave, row_number() OVER (
           PARTITION BY f.op, f.event_ts, f.provider_id, f.npi, f.full_name, f.specialty,
                        f.facility, f.status
           ORDER BY d.wave, f._file_id) AS copy_no
  FROM providers_cdc f JOIN deliveries d ON f._file_id = d.file_id
), c AS (
  SELECT d.wave, row_number() OVER (
           PARTITION BY f.op, f.event_ts, f.claim_id, f.patient_id, f.provider_id, f.service_date,
                        f.icd10_primary, f.cpt_primary, f.billed_amount, f.paid_amount,
                        f.claim_status, f._rescued_data
           ORDER BY d.wave, f._file_id) AS copy_no
  FROM claims_cdc f JOIN deliveries d ON f._file_id = d.file_id
)
SELECT 'patients' AS entity, wave, count(*) AS rows, count(*) FILTER (WHERE copy_no > 1) AS repeats FROM p GROUP BY wave
UNION ALL
SELECT 'providers', wave, count(*), count(*) FILTER (WHERE copy_no > 1) FROM v GROUP BY wave
UNION ALL
SELECT 'claims', wave, count(*), count(*) FILTER (WHERE copy_no > 1) FROM c GROUP BY wave
