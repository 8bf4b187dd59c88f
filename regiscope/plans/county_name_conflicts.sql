-- County FIPS codes listed more than once in the names table (DuckDB dialect).
SELECT fipscounty, count(*)::BIGINT AS rows, count(DISTINCT countyname_fips)::BIGINT AS distinct_names,
       list_sort(list_distinct(list(countyname_fips))) AS names
FROM county_fips_names GROUP BY fipscounty HAVING count(*) >= 2
