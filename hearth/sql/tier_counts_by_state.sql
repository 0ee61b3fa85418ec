, places AS (
  SELECT DISTINCT m.zip, z.fips, z.metro, c.county_name, s.state_name, m.affordability_index, m.affordability_tier
  FROM affordability_metrics m JOIN zip_info z ON m.zip = z.zip JOIN county_info c ON z.fips = c.fips
  JOIN state_info s ON c.state_fips = s.state_fips
)
SELECT state_name, affordability_tier, CAST(count(DISTINCT zip) AS BIGINT) AS zips FROM places GROUP BY ALL
