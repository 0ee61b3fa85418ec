SELECT DISTINCT z.zip, z.fips,
  CASE WHEN z.fips IS NULL THEN 'no_county_code'
       WHEN NOT EXISTS (SELECT 1 FROM hud_rent_info h WHERE h.fips = z.fips) THEN 'no_rent_area'
       WHEN NOT EXISTS (SELECT 1 FROM acs_income_info a WHERE a.fips = z.fips) THEN 'no_income_row'
       WHEN NOT EXISTS (SELECT 1 FROM county_info c WHERE c.fips = z.fips) THEN 'no_county_row'
       WHEN NOT EXISTS (SELECT 1 FROM county_info c JOIN state_info s ON c.state_fips = s.state_fips WHERE c.fips = z.fips) THEN 'no_state_row'
       WHEN z.median_home_value IS NULL THEN 'no_home_value'
       WHEN NOT EXISTS (SELECT 1 FROM acs_income_info a WHERE a.fips = z.fips AND a.median_household_income IS NOT NULL) THEN 'no_income_value'
       ELSE 'no_index' END AS reason
FROM zip_info z WHERE z.zip NOT IN (SELECT zip FROM affordability_metrics)
