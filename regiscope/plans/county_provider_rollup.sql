-- requires: clean_registry
-- Clean providers per state, county and grouping with subtotals (DuckDB dialect).
SELECT CASE GROUPING(state_fips, county_fips, taxonomy_grouping) WHEN 0 THEN 'grouping' WHEN 1 THEN 'county'
            WHEN 3 THEN 'state' ELSE 'total' END AS level,
       state_fips, county_fips, taxonomy_grouping, count(*)::BIGINT AS providers
FROM (SELECT substring(county_fips, 1, 2) AS state_fips, county_fips, taxonomy_grouping FROM clean_registry)
GROUP BY ROLLUP (state_fips, county_fips, taxonomy_grouping)
