-- requires: clean_registry, census_latest_population
-- Clean providers per 100,000 residents of their county (DuckDB dialect).
SELECT p.county_fips, p.providers::BIGINT AS providers, p.individuals::BIGINT AS individuals,
       p.organizations::BIGINT AS organizations, c.population,
       CASE WHEN c.population > 0 THEN p.providers * 100000.0 / c.population END::DOUBLE AS per_100k
FROM (SELECT county_fips, count(*) AS providers, count_if(entity_type = 'Individual') AS individuals,
             count_if(entity_type = 'Organization') AS organizations
      FROM clean_registry WHERE county_fips IS NOT NULL GROUP BY county_fips) p
LEFT JOIN census_latest_population c ON c.county_fips5 = p.county_fips
