, cands AS (
  SELECT 'state_info' AS table_name, state_fips AS key_value FROM state_info WHERE state_fips IS NOT NULL
  UNION ALL SELECT 'county_info', fips FROM county_info WHERE fips IS NOT NULL
  UNION ALL SELECT 'zip_info', zip FROM zip_info WHERE zip IS NOT NULL
  UNION ALL SELECT 'hud_rent_info', hud_area_name || '|' || fips FROM hud_rent_info WHERE hud_area_name IS NOT NULL AND fips IS NOT NULL
  UNION ALL SELECT 'acs_income_info', fips FROM acs_income_info WHERE fips IS NOT NULL
  UNION ALL SELECT 'affordability_metrics', zip FROM affordability_metrics WHERE zip IS NOT NULL
)
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS rows FROM cands GROUP BY ALL HAVING count(*) > 1
