-- Keys whose winning latest event (latest event_ts, a delete wins its tie) is a delete.
WITH ev AS (
  SELECT 'patients' AS entity, patient_id AS entity_key, event_ts,
         coalesce(op IN ('d', 'D'), false) AS is_delete
  FROM patients_cdc WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL
  UNION ALL
  SELECT 'providers', provider_id, event_ts, coalesce(op IN ('d', 'D'), false)
  FROM providers_cdc WHERE provider_id IS NOT NULL AND event_ts IS NOT NULL
  UNION ALL
  SELECT 'claims', claim_id, event_ts, coalesce(op IN ('d', 'D'), false)
  FROM claims_cdc WHERE claim_id IS NOT NULL AND event_ts IS NOT NULL
), latest AS (
  SELECT entity, entity_key, max(event_ts) AS latest_ts FROM ev GROUP BY entity, entity_key
)
SELECT l.entity, l.entity_key, l.latest_ts AS deleted_at
FROM latest l
WHERE EXISTS (SELECT 1 FROM ev WHERE ev.entity = l.entity AND ev.entity_key = l.entity_key
                                 AND ev.event_ts = l.latest_ts AND ev.is_delete)
