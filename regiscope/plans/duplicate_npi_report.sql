-- NPIs held by two or more registry rows and whether the copies disagree (DuckDB dialect).
WITH k AS (SELECT *, trim(npi) AS _npi FROM npi_registry WHERE npi IS NOT NULL),
d AS (SELECT DISTINCT * FROM k),
c AS (SELECT _npi, count(*) AS rows FROM k GROUP BY _npi HAVING count(*) > 1),
dc AS (SELECT _npi, count(*) AS distinct_rows FROM d GROUP BY _npi)
SELECT c._npi AS npi, c.rows::BIGINT AS rows, dc.distinct_rows::BIGINT AS distinct_rows,
       dc.distinct_rows > 1 AS conflicting
FROM c JOIN dc USING (_npi)
