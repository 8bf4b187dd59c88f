-- requires: clean_registry
-- Clean providers with and without a county name and the coverage percentage (DuckDB dialect).
SELECT t::BIGINT AS total_records, w::BIGINT AS records_with_county, (t - w)::BIGINT AS records_without_county,
       CASE WHEN t > 0 THEN CAST(CAST((20000 * w + t) // (2 * t) AS DECIMAL(7,0)) * 0.01 AS DECIMAL(5,2)) END
         AS county_coverage_percentage
FROM (SELECT count(*) AS t, count(county_name) AS w FROM clean_registry)
