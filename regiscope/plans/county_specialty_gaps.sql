-- requires: clean_registry, census_latest_population
-- Populated counties with no clean provider in a taxonomy grouping (DuckDB dialect).
SELECT c.county_fips5 AS county_fips, g.grouping, c.name, c.population
FROM census_latest_population c, (SELECT DISTINCT grouping FROM taxonomy_codes) g
WHERE c.population >= 1
  AND NOT EXISTS (SELECT 1 FROM clean_registry p
                  WHERE p.county_fips = c.county_fips5 AND p.taxonomy_grouping = g.grouping)
