SELECT 'clean_income' AS name, CAST(count(*) AS BIGINT) AS rows FROM income_clean
UNION ALL SELECT 'state_info', count(*) FROM state_info
UNION ALL SELECT 'county_info', count(*) FROM county_info
UNION ALL SELECT 'zip_info', count(*) FROM zip_info
UNION ALL SELECT 'hud_rent_info', count(*) FROM hud_rent_info
UNION ALL SELECT 'acs_income_info', count(*) FROM acs_income_info
UNION ALL SELECT 'affordability_tiers', count(*) FROM affordability_tiers
UNION ALL SELECT 'affordability_metrics', count(*) FROM affordability_metrics
