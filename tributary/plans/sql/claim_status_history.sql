SELECT claim_id, claim_status, billed_amount, paid_amount, start_ts AS valid_from,
       next_ts AS valid_to, next_ts IS NULL AS is_current
FROM claim_status_versions
WHERE NOT is_delete AND (next_ts IS NULL OR next_boundary)
