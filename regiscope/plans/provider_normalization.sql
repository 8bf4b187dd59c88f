-- requires: clean_registry
-- Normalized name, address and ZIP fields of every valid provider (DuckDB dialect).
SELECT npi, entity_type_code, provider_organization_name, provider_other_organization_name, provider_last_name,
       provider_first_name, provider_middle_name, provider_name_prefix, provider_name_suffix, provider_credential,
       provider_location_address_1, provider_location_address_2, provider_city, provider_state,
       provider_postal_code, provider_postal_code_clean
FROM clean_registry
