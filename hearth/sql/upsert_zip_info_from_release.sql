, old_rows AS (
  SELECT
    coalesce(CASE WHEN regexp_full_match(zip_s, '[0-9]+') THEN regexp_replace(zip_s, '^0+(.)', '\1') ELSE zip_s END, 'nan') AS zip,
    coalesce(city_s, 'nan') AS city,
    coalesce(lower(state_s), 'nan') AS state,
    coalesce(metro_s, 'nan') AS metro,
    coalesce(regexp_replace(lower(county_s), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 'nan') AS county,
    CASE WHEN regexp_full_match(old_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(old_s AS DOUBLE) END AS median_home_value
  FROM (SELECT h.*, regexp_replace(o.m2024_11_30, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS old_s FROM hv_strip h POSITIONAL JOIN (SELECT m2024_11_30 FROM home_values) o)
),
old_zip AS (
  SELECT DISTINCT o.zip, o.city, o.metro, o.median_home_value, x.fips
  FROM old_rows o LEFT JOIN crosswalk x ON o.state = x.state AND o.county = x.county
),
merged AS (
  SELECT coalesce(n.zip, o.zip) AS zip,
    CASE WHEN n.zip IS NOT NULL THEN n.city ELSE o.city END AS city,
    CASE WHEN n.zip IS NOT NULL THEN n.metro ELSE o.metro END AS metro,
    CASE WHEN n.zip IS NOT NULL THEN n.median_home_value ELSE o.median_home_value END AS median_home_value,
    CASE WHEN n.zip IS NOT NULL THEN n.fips ELSE o.fips END AS fips,
    CASE WHEN o.zip IS NULL THEN 'inserted' WHEN n.zip IS NULL THEN 'kept'
         WHEN n.city IS NOT DISTINCT FROM o.city AND n.metro IS NOT DISTINCT FROM o.metro
              AND n.median_home_value IS NOT DISTINCT FROM o.median_home_value AND n.fips IS NOT DISTINCT FROM o.fips
         THEN 'unchanged' ELSE 'updated' END AS change
  FROM zip_info n FULL OUTER JOIN old_zip o ON n.zip = o.zip
)
SELECT * FROM merged
