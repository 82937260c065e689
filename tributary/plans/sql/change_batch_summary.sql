WITH rows AS (
  SELECT d.wave, 'patients' AS entity FROM patients_cdc f JOIN deliveries d ON f._file_id = d.file_id
  UNION ALL
  SELECT d.wave, 'providers' FROM providers_cdc f JOIN deliveries d ON f._file_id = d.file_id
  UNION ALL
  SELECT d.wave, 'claims' FROM claims_cdc f JOIN deliveries d ON f._file_id = d.file_id
)
SELECT wave, count(*) FILTER (WHERE entity = 'patients') AS patients,
       count(*) FILTER (WHERE entity = 'providers') AS providers,
       count(*) FILTER (WHERE entity = 'claims') AS claims
FROM rows GROUP BY wave
