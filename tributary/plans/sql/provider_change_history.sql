SELECT provider_id, npi, full_name, specialty, facility, status, __START_AT AS valid_from,
       __END_AT AS valid_to, __END_AT IS NULL AS is_current
FROM dim_providers
