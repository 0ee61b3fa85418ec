SELECT 'state_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM state_info
UNION ALL SELECT 'county_info', count(*) FROM county_info
UNION ALL SELECT 'zip_info', count(*) FROM zip_info
UNION ALL SELECT 'hud_rent_info', count(*) FROM hud_rent_info
UNION ALL SELECT 'acs_income_info', count(*) FROM acs_income_info
