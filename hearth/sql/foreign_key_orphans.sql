, refs AS (
  SELECT 'county_info.state_fips' AS reference, state_fips AS value FROM county_info
    WHERE state_fips IS NOT NULL AND state_fips NOT IN (SELECT state_fips FROM state_info WHERE state_fips IS NOT NULL)
  UNION ALL SELECT 'zip_info.fips', fips FROM zip_info
    WHERE fips IS NOT NULL AND fips NOT IN (SELECT fips FROM county_info WHERE fips IS NOT NULL)
  UNION ALL SELECT 'hud_rent_info.fips', fips FROM hud_rent_info
    WHERE fips IS NOT NULL AND fips NOT IN (SELECT fips FROM county_info WHERE fips IS NOT NULL)
  UNION ALL SELECT 'acs_income_info.fips', fips FROM acs_income_info
    WHERE fips IS NOT NULL AND fips NOT IN (SELECT fips FROM county_info WHERE fips IS NOT NULL)
  UNION ALL SELECT 'affordability_metrics.zip', zip FROM affordability_metrics
    WHERE zip IS NOT NULL AND zip NOT IN (SELECT zip FROM zip_info WHERE zip IS NOT NULL)
  UNION ALL SELECT 'affordability_metrics.affordability_tier', CAST(affordability_tier AS VARCHAR) FROM affordability_metrics
    WHERE affordability_tier IS NOT NULL AND affordability_tier NOT IN (SELECT tier_id FROM affordability_tiers)
)
SELECT reference, value, CAST(count(*) AS BIGINT) AS rows FROM refs GROUP BY ALL
