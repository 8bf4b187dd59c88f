-- Raw postal codes by form per state (DuckDB dialect).
SELECT provider_state, form, count(*)::BIGINT AS rows,
       count_if(coalesce(provider_postal_code <> trim(provider_postal_code), false))::BIGINT AS padded
FROM (SELECT provider_state, provider_postal_code,
             CASE WHEN provider_postal_code IS NULL THEN 'null'
                  WHEN trim(provider_postal_code) = '' THEN 'empty'
                  WHEN regexp_full_match(trim(provider_postal_code), '[0-9]{5}') THEN 'zip5'
                  WHEN regexp_full_match(trim(provider_postal_code), '[0-9]{9}') THEN 'zip9'
                  WHEN regexp_full_match(trim(provider_postal_code), '[0-9]{5}-[0-9]{4}') THEN 'zip5_dash4'
                  WHEN regexp_full_match(trim(provider_postal_code), '[0-9]{1,4}') THEN 'short'
                  WHEN regexp_full_match(trim(provider_postal_code), '[0-9]+') THEN 'digits_other'
                  ELSE 'other' END AS form
      FROM npi_registry)
GROUP BY ALL
