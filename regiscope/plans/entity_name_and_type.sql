-- requires: clean_registry
-- Entity type label and display name of every valid provider (DuckDB dialect).
SELECT npi, entity_type, entity_name FROM clean_registry
