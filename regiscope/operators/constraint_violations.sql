-- Violations of each registry table rule, counted over raw rows (DuckDB dialect).
WITH r AS (
  SELECT trim(npi) AS k, npi IS NULL AS npi_null,
         coalesce(regexp_full_match(trim(entity_type_code), '[0-9]+'), false)
           AND NOT regexp_full_match(trim(entity_type_code), '0*[12]') AS bad_value,
         (coalesce(length(rtrim(npi)) > 10, false)
           OR coalesce(length(rtrim(entity_type_code)) > 10, false)
           OR coalesce(length(rtrim(provider_organization_name)) > 100, false)
           OR coalesce(length(rtrim(provider_other_organization_name)) > 100, false)
           OR coalesce(length(rtrim(provider_last_name)) > 100, false)
           OR coalesce(length(rtrim(provider_first_name)) > 100, false)
           OR coalesce(length(rtrim(provider_middle_name)) > 100, false)
           OR coalesce(length(rtrim(provider_name_prefix)) > 20, false)
           OR coalesce(length(rtrim(provider_name_suffix)) > 20, false)
           OR coalesce(length(rtrim(provider_credential)) > 100, false)
           OR coalesce(length(rtrim(provider_location_address_1)) > 100, false)
           OR coalesce(length(rtrim(provider_location_address_2)) > 100, false)
           OR coalesce(length(rtrim(provider_city)) > 100, false)
           OR coalesce(length(rtrim(provider_state)) > 50, false)
           OR coalesce(length(rtrim(provider_postal_code)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_1)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_2)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_3)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_4)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_5)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_6)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_7)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_8)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_9)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_10)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_11)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_12)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_13)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_14)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_taxonomy_code_15)) > 20, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_1)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_2)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_3)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_4)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_5)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_6)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_7)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_8)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_9)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_10)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_11)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_12)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_13)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_14)) > 10, false)
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_15)) > 10, false)) AS too_long
  FROM npi_registry
)
SELECT 'npi_null' AS rule, count_if(npi_null)::BIGINT AS violations FROM r
UNION ALL
SELECT 'npi_repeated', coalesce(sum(n), 0)::BIGINT
FROM (SELECT k, count(*) AS n FROM r WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)
UNION ALL SELECT 'entity_code_value', count_if(bad_value)::BIGINT FROM r
UNION ALL SELECT 'too_long', count_if(too_long)::BIGINT FROM r
