-- Update rows older than the same provider's row in an earlier week (DuckDB dialect).
WITH r AS (
  SELECT trim(npi) AS npi, source_file, file_week_start, CASE WHEN regexp_full_match(last_update_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(last_update_date, '%m/%d/%Y') AS DATE) END AS d
  FROM npi_weekly_updates WHERE regexp_full_match(trim(npi), '[0-9]{10}')
),
pf AS (SELECT npi, source_file, min(file_week_start) AS file_week_start, max(d) AS file_date
       FROM r GROUP BY npi, source_file),
withprior AS (
  SELECT pf.*, (SELECT max(r2.d) FROM r r2 WHERE r2.npi = pf.npi AND r2.file_week_start < pf.file_week_start)
           AS prior_date
  FROM pf
)
SELECT npi, source_file, file_week_start, file_date, prior_date FROM withprior WHERE file_date < prior_date
