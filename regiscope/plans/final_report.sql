-- requires: clean_registry
-- The 19-column report view (DuckDB dialect).
SELECT npi, CASE entity_type_code WHEN 1 THEN 'Provider' WHEN 2 THEN 'Facility' ELSE 'Unknown' END AS entity_type,
       entity_name, provider_location_address_1, provider_location_address_2, provider_city, provider_state,
       provider_postal_code, county_name, state_name, primary_taxonomy_code, taxonomy_grouping,
       taxonomy_classification, taxonomy_specialization, has_complete_address, has_valid_zip,
       has_primary_taxonomy, has_county_info, data_quality_score
FROM clean_registry
ORDER BY state_name ASC NULLS LAST, county_name ASC NULLS LAST, entity_name ASC NULLS LAST, npi
