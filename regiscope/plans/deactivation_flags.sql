-- requires: clean_registry, deactivation_latest_status
-- Clean providers with deactivation dates and an is_active flag (DuckDB dialect).
SELECT c.*, s.deactivated_on, s.reactivated_on,
       NOT coalesce(s.deactivated_on IS NOT NULL
                    AND (s.reactivated_on IS NULL OR s.reactivated_on < s.deactivated_on), false) AS is_active
FROM clean_registry c LEFT JOIN deactivation_latest_status s ON s.npi = c.npi
