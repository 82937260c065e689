SELECT f.*, p.full_name, p.specialty, p.facility
FROM fact_claims f
LEFT JOIN (SELECT * FROM dim_providers WHERE __END_AT IS NULL) p ON f.provider_id = p.provider_id
