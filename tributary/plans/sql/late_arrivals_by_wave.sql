-- An event is late when a valid event of its key landed in an earlier wave with a later event_ts.
WITH ev AS (
  SELECT 'patients' AS entity, f.patient_id AS k, f.event_ts, d.wave
  FROM patients_cdc f JOIN deliveries d ON f._file_id = d.file_id
  WHERE f.patient_id IS NOT NULL AND f.event_ts IS NOT NULL
  UNION ALL
  SELECT 'providers', f.provider_id, f.event_ts, d.wave
  FROM providers_cdc f JOIN deliveries d ON f._file_id = d.file_id
  WHERE f.provider_id IS NOT NULL AND f.event_ts IS NOT NULL
  UNION ALL
  SELECT 'claims', f.claim_id, f.event_ts, d.wave
  FROM claims_cdc f JOIN deliveries d ON f._file_id = d.file_id
  WHERE f.claim_id IS NOT NULL AND f.event_ts IS NOT NULL
), wave_max AS (
  SELECT entity, k, wave, max(event_ts) AS mx FROM ev GROUP BY ALL
)
SELECT e.entity, e.wave, count(*) AS events,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM wave_max w
         WHERE w.entity = e.entity AND w.k = e.k AND w.wave < e.wave AND w.mx > e.event_ts)) AS late_events
FROM ev e GROUP BY e.entity, e.wave
