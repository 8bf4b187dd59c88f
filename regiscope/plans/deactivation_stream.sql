-- requires: deactivation_flags
-- After every list row has streamed in, the flagged table equals the batch result (DuckDB dialect).
SELECT * FROM deactivation_flags
