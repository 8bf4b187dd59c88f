-- Exact distinct trimmed NPIs per raw practice state (DuckDB dialect).
SELECT provider_state, count(DISTINCT trim(npi))::DOUBLE AS distinct_npis FROM npi_registry GROUP BY provider_state
