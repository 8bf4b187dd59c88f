-- The crosswalk with exact decimal ratios (DuckDB dialect).
SELECT zip, county, usps_zip_pref_city, usps_zip_pref_state,
       TRY_CAST(res_ratio AS DECIMAL(15,10)) AS res_ratio, TRY_CAST(bus_ratio AS DECIMAL(15,10)) AS bus_ratio,
       TRY_CAST(oth_ratio AS DECIMAL(15,10)) AS oth_ratio, TRY_CAST(tot_ratio AS DECIMAL(15,10)) AS tot_ratio
FROM zip_county_xwalk
