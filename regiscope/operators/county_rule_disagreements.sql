-- requires: census_rows
-- ZIPs whose county differs when ranked by total address ratio instead of population (DuckDB dialect).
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
by_pop AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY population DESC NULLS LAST,
           tot_ratio DESC NULLS LAST, county_fips ASC NULLS LAST, county_name ASC NULLS LAST,
           state_name ASC NULLS LAST) AS rn FROM cand) WHERE rn = 1
),
by_ratio AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY tot_ratio DESC NULLS LAST,
           population DESC NULLS LAST, county_fips ASC NULLS LAST, county_name ASC NULLS LAST,
           state_name ASC NULLS LAST) AS rn FROM cand) WHERE rn = 1
)
SELECT p.zip, p.county_fips AS county_by_population, r.county_fips AS county_by_ratio,
       p.population AS population_of_population_pick, r.population AS population_of_ratio_pick,
       p.tot_ratio AS ratio_of_population_pick, r.tot_ratio AS ratio_of_ratio_pick
FROM by_pop p JOIN by_ratio r USING (zip)
WHERE p.county_fips <> r.county_fips
