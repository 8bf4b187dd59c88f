-- Clean provider table: screened, normalized providers with primary specialty,
-- requires: census_rows
-- one county per ZIP and a quality score (DuckDB dialect; run_ts 2025-07-01 00:00:00).
WITH screened AS (
  SELECT DISTINCT *, trim(npi) AS _npi,
    CASE WHEN NOT coalesce(regexp_full_match(trim(npi), '[0-9]{10}'), false) THEN 'npi_format'
         WHEN NOT coalesce(regexp_full_match(trim(entity_type_code), '[0-9]+'), false) THEN 'entity_code_format'
         WHEN NOT regexp_full_match(trim(entity_type_code), '0*[12]') THEN 'entity_code_value'
         WHEN coalesce(length(rtrim(npi)) > 10, false)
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
           OR coalesce(length(rtrim(healthcare_provider_primary_taxonomy_switch_15)) > 10, false)
         THEN 'too_long' END AS _reason
  FROM npi_registry
),
passing AS (SELECT * FROM screened WHERE _reason IS NULL),
valid AS (
  SELECT * FROM passing
  WHERE _npi IN (SELECT _npi FROM passing GROUP BY _npi HAVING count(*) = 1)
),
norm AS (
  SELECT _npi AS npi,
         CAST(trim(entity_type_code) AS INTEGER) AS entity_type_code,
         substring(trim(provider_organization_name), 1, 200) AS provider_organization_name,
         substring(trim(provider_other_organization_name), 1, 200) AS provider_other_organization_name,
         substring(trim(provider_last_name), 1, 100) AS provider_last_name,
         substring(trim(provider_first_name), 1, 100) AS provider_first_name,
         substring(trim(provider_middle_name), 1, 100) AS provider_middle_name,
         substring(trim(provider_name_prefix), 1, 10) AS provider_name_prefix,
         substring(trim(provider_name_suffix), 1, 10) AS provider_name_suffix,
         substring(trim(provider_credential), 1, 50) AS provider_credential,
         substring(trim(provider_location_address_1), 1, 100) AS provider_location_address_1,
         substring(trim(provider_location_address_2), 1, 100) AS provider_location_address_2,
         substring(trim(provider_city), 1, 100) AS provider_city,
         substring(trim(provider_state), 1, 50) AS provider_state,
         substring(trim(provider_postal_code), 1, 10) AS provider_postal_code,
         CASE WHEN regexp_matches(trim(provider_postal_code), '^[0-9]{5}')
              THEN substring(trim(provider_postal_code), 1, 5) END AS provider_postal_code_clean,
         CASE WHEN healthcare_provider_primary_taxonomy_switch_1 = 'Y' THEN healthcare_provider_taxonomy_code_1
              WHEN healthcare_provider_primary_taxonomy_switch_2 = 'Y' THEN healthcare_provider_taxonomy_code_2
              WHEN healthcare_provider_primary_taxonomy_switch_3 = 'Y' THEN healthcare_provider_taxonomy_code_3
              WHEN healthcare_provider_primary_taxonomy_switch_4 = 'Y' THEN healthcare_provider_taxonomy_code_4
              WHEN healthcare_provider_primary_taxonomy_switch_5 = 'Y' THEN healthcare_provider_taxonomy_code_5
              WHEN healthcare_provider_primary_taxonomy_switch_6 = 'Y' THEN healthcare_provider_taxonomy_code_6
              WHEN healthcare_provider_primary_taxonomy_switch_7 = 'Y' THEN healthcare_provider_taxonomy_code_7
              WHEN healthcare_provider_primary_taxonomy_switch_8 = 'Y' THEN healthcare_provider_taxonomy_code_8
              WHEN healthcare_provider_primary_taxonomy_switch_9 = 'Y' THEN healthcare_provider_taxonomy_code_9
              WHEN healthcare_provider_primary_taxonomy_switch_10 = 'Y' THEN healthcare_provider_taxonomy_code_10
              WHEN healthcare_provider_primary_taxonomy_switch_11 = 'Y' THEN healthcare_provider_taxonomy_code_11
              WHEN healthcare_provider_primary_taxonomy_switch_12 = 'Y' THEN healthcare_provider_taxonomy_code_12
              WHEN healthcare_provider_primary_taxonomy_switch_13 = 'Y' THEN healthcare_provider_taxonomy_code_13
              WHEN healthcare_provider_primary_taxonomy_switch_14 = 'Y' THEN healthcare_provider_taxonomy_code_14
              WHEN healthcare_provider_primary_taxonomy_switch_15 = 'Y' THEN healthcare_provider_taxonomy_code_15
              ELSE coalesce(healthcare_provider_taxonomy_code_1, healthcare_provider_taxonomy_code_2,
                            healthcare_provider_taxonomy_code_3) END AS primary_taxonomy_code
  FROM valid
),
pop AS (SELECT state_fips, county_fips, max(population) AS population FROM census_rows GROUP BY ALL),
named AS (
  SELECT n.fipscounty, n.countyname_fips AS county_name, n.state_name, pop.population
  FROM county_fips_names n
  LEFT JOIN pop ON left(n.fipscounty, 2) = pop.state_fips AND right(n.fipscounty, 3) = pop.county_fips
),
cand AS (
  SELECT x.zip, x.county AS county_fips, TRY_CAST(x.tot_ratio AS DECIMAL(15,10)) AS tot_ratio,
         named.county_name, named.state_name, named.population
  FROM zip_county_xwalk x LEFT JOIN named ON x.county = named.fipscounty
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zip ORDER BY population DESC NULLS LAST,
             tot_ratio DESC NULLS LAST, county_fips ASC NULLS LAST, county_name ASC NULLS LAST,
             state_name ASC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1
),
enriched AS (
  SELECT norm.*,
         CASE entity_type_code WHEN 1 THEN 'Individual' WHEN 2 THEN 'Organization' ELSE 'Unknown' END AS entity_type,
         substring(CASE WHEN entity_type_code = 1 THEN trim(concat_ws(' ', nullif(provider_name_prefix, ''),
                            nullif(provider_first_name, ''), nullif(provider_middle_name, ''),
                            nullif(provider_last_name, ''), nullif(provider_name_suffix, ''),
                            nullif(provider_credential, '')))
                        WHEN entity_type_code = 2 THEN CASE WHEN provider_organization_name IS NOT NULL
                            AND provider_organization_name <> '' THEN provider_organization_name
                            ELSE 'Unknown Organization' END
                        ELSE 'Unknown' END, 1, 200) AS entity_name,
         substring(t.grouping, 1, 100) AS taxonomy_grouping,
         substring(t.classification, 1, 100) AS taxonomy_classification,
         substring(t.specialization, 1, 100) AS taxonomy_specialization,
         w.county_fips, w.county_name, w.state_name, w.tot_ratio
  FROM norm
  LEFT JOIN taxonomy_codes t ON t.code = norm.primary_taxonomy_code
  LEFT JOIN winners w ON w.zip = norm.provider_postal_code_clean
),
flagged AS (
  SELECT *,
         provider_location_address_1 IS NOT NULL AND provider_city IS NOT NULL
           AND provider_state IS NOT NULL AS has_complete_address,
         provider_postal_code_clean IS NOT NULL AS has_valid_zip,
         coalesce(primary_taxonomy_code <> '', false) AS has_primary_taxonomy,
         county_fips IS NOT NULL AND county_name IS NOT NULL AS has_county_info
  FROM enriched
)
SELECT npi, entity_type_code, entity_type, entity_name, provider_organization_name,
       provider_last_name, provider_first_name, provider_middle_name, provider_name_prefix,
       provider_name_suffix, provider_credential, provider_other_organization_name,
       provider_location_address_1, provider_location_address_2, provider_city, provider_state,
       provider_postal_code, provider_postal_code_clean, primary_taxonomy_code,
       CAST(NULL AS VARCHAR) AS primary_taxonomy_switch,
       taxonomy_grouping, taxonomy_classification, taxonomy_specialization,
       county_fips, county_name, state_name,
       CAST(round(tot_ratio, 4) AS DECIMAL(5,4)) AS zip_county_ratio,
       has_complete_address, has_valid_zip, has_primary_taxonomy, has_county_info,
       CAST((CASE WHEN coalesce(entity_name <> '', false) THEN 20 ELSE 0 END)
            + 20 * CAST(has_complete_address AS INTEGER) + 20 * CAST(has_valid_zip AS INTEGER)
            + 20 * CAST(has_primary_taxonomy AS INTEGER) + 20 * CAST(has_county_info AS INTEGER)
            AS INTEGER) AS data_quality_score,
       TIMESTAMP '2025-07-01 00:00:00' AS created_at,
       TIMESTAMP '2025-07-01 00:00:00' AS updated_at
FROM flagged
