-- requires: clean_registry
-- Quality flags and score of every valid provider (DuckDB dialect).
SELECT npi, has_complete_address, has_valid_zip, has_primary_taxonomy, has_county_info, data_quality_score
FROM clean_registry
