-- requires: clean_registry
-- Primary codes matching no code of the list (DuckDB dialect).
SELECT primary_taxonomy_code, count(*)::BIGINT AS providers,
       trim(primary_taxonomy_code) IN (SELECT trim(code) FROM taxonomy_codes) AS trimmed_match
FROM clean_registry
WHERE coalesce(primary_taxonomy_code <> '', false)
  AND primary_taxonomy_code NOT IN (SELECT code FROM taxonomy_codes)
GROUP BY primary_taxonomy_code
