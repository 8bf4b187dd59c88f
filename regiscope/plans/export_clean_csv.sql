-- requires: clean_registry
-- The quoted CSV export read back as text: NULL reads as '', ZIP5 zero-padded (DuckDB dialect).
SELECT coalesce(npi, '') AS npi,
       coalesce(entity_type, '') AS entity_type,
       coalesce(entity_name, '') AS entity_name,
       coalesce(provider_location_address_1, '') AS provider_location_address_1,
       coalesce(provider_location_address_2, '') AS provider_location_address_2,
       coalesce(provider_city, '') AS provider_city,
       coalesce(provider_state, '') AS provider_state,
       coalesce(CASE WHEN length(provider_postal_code_clean) < 5 THEN lpad(provider_postal_code_clean, 5, '0') ELSE provider_postal_code_clean END, '') AS provider_postal_code_clean,
       coalesce(county_name, '') AS county_name,
       coalesce(state_name, '') AS state_name,
       coalesce(primary_taxonomy_code, '') AS primary_taxonomy_code,
       coalesce(taxonomy_grouping, '') AS taxonomy_grouping,
       coalesce(taxonomy_classification, '') AS taxonomy_classification,
       coalesce(taxonomy_specialization, '') AS taxonomy_specialization,
       coalesce(CAST(data_quality_score AS VARCHAR), '') AS data_quality_score
FROM clean_registry
