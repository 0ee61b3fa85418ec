, places AS (
  SELECT DISTINCT m.zip, z.fips, z.metro, c.county_name, s.state_name, m.affordability_index, m.affordability_tier
  FROM affordability_metrics m JOIN zip_info z ON m.zip = z.zip JOIN county_info c ON z.fips = c.fips
  JOIN state_info s ON c.state_fips = s.state_fips
),
per_county AS (
  SELECT fips, county_name, state_name, CAST(count(DISTINCT zip) AS BIGINT) AS scored_zips,
    CASE WHEN isnan(avg(affordability_index)) THEN NULL ELSE avg(affordability_index) END AS mean_index
  FROM places GROUP BY fips, county_name, state_name
),
rent_range AS (SELECT fips, min(fmr_2br) AS min_fmr_2br, max(fmr_2br) AS max_fmr_2br FROM hud_rent_info GROUP BY fips)
SELECT p.fips, p.county_name, p.state_name, p.scored_zips, p.mean_index, a.median_household_income, r.min_fmr_2br, r.max_fmr_2br
FROM per_county p LEFT JOIN acs_income_info a ON p.fips = a.fips LEFT JOIN rent_range r ON p.fips = r.fips
