, areas AS (SELECT DISTINCT hud_area_name, fips FROM hud_rent_info),
zip_fips AS (SELECT DISTINCT zip, fips FROM zip_info WHERE fips IS NOT NULL),
per_fips AS (
  SELECT z.fips, count(*) AS zips, count(m.zip) AS scored_zips
  FROM zip_fips z LEFT JOIN (SELECT DISTINCT zip FROM affordability_metrics) m ON z.zip = m.zip
  GROUP BY z.fips
)
SELECT a.hud_area_name, a.fips,
  CAST(coalesce(p.zips, 0) AS BIGINT) AS zips,
  CAST(coalesce(p.scored_zips, 0) AS BIGINT) AS scored_zips,
  a.fips IN (SELECT fips FROM county_info WHERE fips IS NOT NULL) AS has_county_row,
  a.fips IN (SELECT fips FROM acs_income_info WHERE fips IS NOT NULL) AS has_income_row
FROM areas a LEFT JOIN per_fips p ON a.fips = p.fips
