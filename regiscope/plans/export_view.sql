-- requires: clean_registry
-- The 15-column export view (DuckDB dialect).
SELECT npi, entity_type, entity_name, provider_location_address_1, provider_location_address_2, provider_city,
       provider_state, provider_postal_code_clean, county_name, state_name, primary_taxonomy_code,
       taxonomy_grouping, taxonomy_classification, taxonomy_specialization, data_quality_score
FROM clean_registry ORDER BY npi
