-- requires: deactivation_flags
-- Active and deactivated clean providers per county (DuckDB dialect).
SELECT county_fips, count(*)::BIGINT AS providers, count_if(is_active)::BIGINT AS active,
       count_if(NOT is_active)::BIGINT AS deactivated
FROM deactivation_flags GROUP BY county_fips
