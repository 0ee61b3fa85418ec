SELECT affordability_tier, CAST(count(*) AS BIGINT) AS zips, min(affordability_index) AS min_index, max(affordability_index) AS max_index
FROM affordability_metrics WHERE affordability_tier IS NOT NULL GROUP BY affordability_tier
