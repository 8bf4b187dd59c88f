-- requires: clean_registry
-- Primary taxonomy code and labels of every valid provider (DuckDB dialect).
SELECT npi, primary_taxonomy_code, taxonomy_grouping, taxonomy_classification, taxonomy_specialization
FROM clean_registry
