, hv_long AS (
  SELECT regionname, city, state, metro, countyname, period, v
  FROM (SELECT regionname, city, state, metro, countyname, COLUMNS('^m[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM home_values)
  UNPIVOT INCLUDE NULLS (v FOR period IN (COLUMNS('^m[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
),
hl_strip AS (
  SELECT period, regexp_replace(regionname, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS zip_s, regexp_replace(city, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS city_s, regexp_replace(state, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS state_s,
    regexp_replace(metro, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS metro_s, regexp_replace(countyname, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS county_s, regexp_replace(v, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS value_s
  FROM hv_long
),
hl_rows AS (
  SELECT period,
    coalesce(CASE WHEN regexp_full_match(zip_s, '[0-9]+') THEN regexp_replace(zip_s, '^0+(.)', '\1') ELSE zip_s END, 'nan') AS zip,
    coalesce(city_s, 'nan') AS city,
    coalesce(lower(state_s), 'nan') AS state,
    coalesce(metro_s, 'nan') AS metro,
    coalesce(regexp_replace(lower(county_s), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 'nan') AS county,
    CASE WHEN regexp_full_match(value_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value_s AS DOUBLE) END AS median_home_value
  FROM hl_strip
),
counted AS (
  SELECT DISTINCT period, zip, state, metro, median_home_value AS v FROM hl_rows WHERE median_home_value IS NOT NULL
),
by_area AS (
  SELECT 'nation' AS level, 'all' AS area, period, zip, v FROM counted
  UNION ALL SELECT 'state', state, period, zip, v FROM counted
  UNION ALL SELECT 'metro', metro, period, zip, v FROM counted WHERE metro <> 'nan'
),
medians AS (
  SELECT level, area, period, count(DISTINCT zip) AS zips, median(v) AS m,
    last_day(strptime(substr(period, 2), '%Y_%m_%d')::DATE) AS day
  FROM by_area GROUP BY level, area, period
)
SELECT a.level, a.area, a.period, a.zips, a.m AS median_home_value, a.m / nullif(b.m, 0) - 1 AS yearly_change
FROM medians a LEFT JOIN medians b ON a.level = b.level AND a.area = b.area AND b.day = last_day(a.day - INTERVAL 1 YEAR)
