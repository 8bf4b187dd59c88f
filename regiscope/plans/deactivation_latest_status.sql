-- Current deactivation status of each listed NPI (DuckDB dialect).
WITH r AS (
  SELECT trim(npi) AS npi, list_published, CASE WHEN regexp_full_match(deactivation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(deactivation_date, '%m/%d/%Y') AS DATE) END AS d, CASE WHEN regexp_full_match(reactivation_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(reactivation_date, '%m/%d/%Y') AS DATE) END AS re
  FROM npi_deactivations
),
latest AS (SELECT npi, max(list_published) AS latest_list, count(DISTINCT list_published) AS lists FROM r GROUP BY npi),
s AS (
  SELECT l.npi, l.latest_list, max(r.d) AS deactivated_on, max(r.re) AS reactivated_on, l.lists
  FROM latest l JOIN r ON r.npi = l.npi AND r.list_published = l.latest_list
  GROUP BY l.npi, l.latest_list, l.lists
)
SELECT npi, latest_list, deactivated_on, reactivated_on, lists::BIGINT AS lists,
       npi IN (SELECT trim(npi) FROM npi_registry) AS in_registry
FROM s
