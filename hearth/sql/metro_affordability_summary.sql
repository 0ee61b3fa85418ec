, zips AS (
  SELECT DISTINCT m.zip, z.metro, m.affordability_index, m.affordability_tier
  FROM affordability_metrics m JOIN zip_info z ON m.zip = z.zip
)
SELECT metro, CAST(count(DISTINCT zip) AS BIGINT) AS scored_zips,
  CASE WHEN isnan(avg(affordability_index)) THEN NULL ELSE avg(affordability_index) END AS mean_index,
  CAST(sum(CASE WHEN affordability_tier = 5 THEN 1 ELSE 0 END) AS BIGINT) AS tier_5_zips
FROM zips GROUP BY metro
