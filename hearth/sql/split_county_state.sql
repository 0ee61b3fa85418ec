SELECT DISTINCT county_full_name AS "NAME", county_name, state_name FROM income_rows WHERE county_full_name IS NOT NULL
