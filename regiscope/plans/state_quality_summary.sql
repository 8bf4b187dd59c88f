-- requires: clean_registry
-- Quality per practice state (DuckDB dialect).
SELECT provider_state, count(*)::BIGINT AS providers, avg(data_quality_score)::DOUBLE AS avg_score,
       avg(has_complete_address::INTEGER)::DOUBLE AS complete_address_share,
       avg(has_valid_zip::INTEGER)::DOUBLE AS valid_zip_share,
       avg(has_primary_taxonomy::INTEGER)::DOUBLE AS primary_taxonomy_share,
       avg(has_county_info::INTEGER)::DOUBLE AS county_info_share
FROM clean_registry GROUP BY provider_state
