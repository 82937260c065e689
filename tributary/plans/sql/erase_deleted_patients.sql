WITH ev AS (
  -- Patients whose latest event is a delete, with what was stored about them and the claims that name them.
  SELECT patient_id, event_ts, coalesce(op IN ('d', 'D'), false) AS is_delete
  FROM patients_cdc WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL
), deleted AS (
  SELECT patient_id, max(event_ts) AS deleted_at FROM ev GROUP BY patient_id
  HAVING max(event_ts) = max(event_ts) FILTER (WHERE is_delete)
)
SELECT patient_id, deleted_at,
       (SELECT count(*) FROM patients_cdc p WHERE p.patient_id = d.patient_id) AS raw_rows_erased,
       (SELECT count(*) FROM dim_patients h WHERE h.patient_id = d.patient_id) AS versions_erased,
       (SELECT count(*) FROM fact_claims f WHERE f.patient_id = d.patient_id) AS claims_kept
FROM deleted d
