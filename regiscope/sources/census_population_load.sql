-- requires: census_rows
-- County population rows appended from the good census replies (DuckDB dialect).
SELECT payload_id, name, population, state_fips, county_fips FROM census_rows
