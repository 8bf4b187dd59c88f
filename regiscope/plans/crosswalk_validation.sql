-- Per ZIP checks of the loaded crosswalk (DuckDB dialect).
WITH x AS (
  SELECT zip, county, usps_zip_pref_city, usps_zip_pref_state,
         TRY_CAST(res_ratio AS DECIMAL(15,10)) AS res_ratio, TRY_CAST(bus_ratio AS DECIMAL(15,10)) AS bus_ratio,
         TRY_CAST(oth_ratio AS DECIMAL(15,10)) AS oth_ratio, TRY_CAST(tot_ratio AS DECIMAL(15,10)) AS tot_ratio
  FROM zip_county_xwalk
),
d AS (SELECT DISTINCT * FROM x),
per AS (
  SELECT zip, count(*) AS rows, count(DISTINCT county) AS distinct_counties,
         count_if(res_ratio IS NULL OR bus_ratio IS NULL OR oth_ratio IS NULL OR tot_ratio IS NULL) AS null_ratio_rows,
         count(DISTINCT substring(county, 1, 2)) AS states
  FROM x GROUP BY zip
),
dd AS (SELECT zip, count(*) AS dn, CAST(sum(tot_ratio) AS DECIMAL(25,10)) AS tot_ratio_sum FROM d GROUP BY zip),
un AS (
  SELECT zip, count(*) AS u FROM (SELECT DISTINCT zip, county FROM x)
  WHERE county NOT IN (SELECT fipscounty FROM county_fips_names) GROUP BY zip
)
SELECT per.zip, rows::BIGINT AS rows, distinct_counties::BIGINT AS distinct_counties,
       (rows - dn)::BIGINT AS repeated_rows, null_ratio_rows::BIGINT AS null_ratio_rows, tot_ratio_sum,
       coalesce(u, 0)::BIGINT AS unnamed_counties, states::BIGINT AS states
FROM per JOIN dd USING (zip) LEFT JOIN un USING (zip)
