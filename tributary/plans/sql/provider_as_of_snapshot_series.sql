SELECT last_day(CAST(m AS DATE)) AS month_end, provider_id, npi, full_name, specialty, facility, status
FROM dim_providers
JOIN generate_series(TIMESTAMPTZ '2023-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-01 00:00:00+00', INTERVAL 1 MONTH) AS months(m)
  ON __START_AT < m + INTERVAL 1 MONTH AND (__END_AT IS NULL OR __END_AT >= m + INTERVAL 1 MONTH)
