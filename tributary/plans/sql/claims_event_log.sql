-- One event per claim and event_ts (a delete wins, then the greatest payload), deletes kept.
SELECT claim_id, event_ts, patient_id, provider_id, service_date, icd10_primary, cpt_primary,
       billed_amount, paid_amount, claim_status, is_delete
FROM (
  SELECT *, coalesce(op IN ('d', 'D'), false) AS is_delete,
    row_number() OVER (
      PARTITION BY claim_id, event_ts
      ORDER BY coalesce(op IN ('d', 'D'), false) DESC,
               patient_id DESC NULLS LAST, provider_id DESC NULLS LAST, service_date DESC NULLS LAST,
               icd10_primary DESC NULLS LAST, cpt_primary DESC NULLS LAST,
               billed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST,
               claim_status DESC NULLS LAST) AS rn
  FROM claims_cdc
  WHERE claim_id IS NOT NULL AND event_ts IS NOT NULL
) AS ranked
WHERE rn = 1
