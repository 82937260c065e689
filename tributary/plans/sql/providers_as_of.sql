SELECT provider_id, npi, full_name, specialty, facility, status
FROM dim_providers
WHERE __START_AT <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2024-07-01 00:00:00+00' < __END_AT)
