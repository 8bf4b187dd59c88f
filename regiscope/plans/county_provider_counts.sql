-- requires: clean_registry
-- Clean providers per county, entity type and taxonomy grouping (DuckDB dialect).
SELECT county_fips, entity_type, taxonomy_grouping, count(*)::BIGINT AS providers FROM clean_registry GROUP BY ALL
