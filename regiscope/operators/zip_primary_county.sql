-- requires: census_rows
-- The county chosen for each crosswalk ZIP: largest population first (DuckDB dialect).
WITH pop AS (SELECT state_fips, county_fips, max(population) AS population FROM census_rows GROUP BY ALL),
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zip ORDER BY population DESC NULLS LAST,
           tot_ratio DESC NULLS LAST, county_fips ASC NULLS LAST, county_name ASC NULLS LAST,
           state_name ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY zip) AS candidates
  FROM cand
)
SELECT zip, county_fips, county_name, state_name, tot_ratio, population, candidates::BIGINT AS candidates
FROM ranked WHERE rn = 1
