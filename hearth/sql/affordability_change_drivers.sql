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
hl_zip AS (
  SELECT DISTINCT h.period, h.zip, h.city, h.metro, h.median_home_value, x.fips
  FROM hl_rows h LEFT JOIN crosswalk x ON h.state = x.state AND h.county = x.county
),
rh_strip AS (
  SELECT
    regexp_replace(stusps, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS state_s,
    regexp_replace(countyname, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS county_s,
    hud_area_name, effective_from,
    regexp_replace(fips, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS fips_s,
    regexp_replace(fmr_1, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS fmr_1_s,
    regexp_replace(fmr_2, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS fmr_2_s,
    regexp_replace(fmr_3, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS fmr_3_s
  FROM rent_history
),
rh_parsed AS (
  SELECT
    coalesce(lower(state_s), 'nan') AS state,
    coalesce(regexp_replace(lower(county_s), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 'nan') AS county,
    hud_area_name, effective_from,
    CASE WHEN regexp_full_match(fips_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fips_s AS DOUBLE) END AS fips_x,
    CASE WHEN regexp_full_match(fmr_1_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fmr_1_s AS DOUBLE) END AS fmr_1br,
    CASE WHEN regexp_full_match(fmr_2_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fmr_2_s AS DOUBLE) END AS fmr_2br,
    CASE WHEN regexp_full_match(fmr_3_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fmr_3_s AS DOUBLE) END AS fmr_3br
  FROM rh_strip
),
rh_fips AS (
  SELECT state, county, hud_area_name, effective_from,
    CASE WHEN fips_x IS NULL OR isinf(fips_x) OR isnan(fips_x) THEN NULL
         ELSE CAST(CAST(floor(fips_x / 100000.0) AS HUGEINT) AS VARCHAR) END AS fips_t,
    fmr_1br, fmr_2br, fmr_3br
  FROM rh_parsed
),
dated_rents AS (
  SELECT DISTINCT state, county, hud_area_name, effective_from,
    CASE WHEN fips_t IS NULL THEN '00000' WHEN length(fips_t) >= 5 THEN fips_t ELSE lpad(fips_t, 5, '0') END AS fips,
    fmr_1br, fmr_2br, fmr_3br
  FROM rh_fips
),
months AS (
  SELECT DISTINCT period, strptime(substr(period, 2), '%Y_%m_%d')::DATE AS day FROM hl_zip
),
newest AS (
  SELECT m.period, m.day, r.fips, max(r.effective_from) AS effective_from
  FROM months m JOIN dated_rents r ON r.effective_from <= m.day AND r.fips <> '00000' GROUP BY ALL
),
in_force AS (
  SELECT DISTINCT n.period, n.day, n.fips, r.hud_area_name, r.fmr_2br FROM newest n JOIN dated_rents r USING (fips, effective_from)
),
valued AS (
  SELECT z.zip, z.fips, z.period, z.median_home_value AS v, m.day, a.median_household_income AS income
  FROM hl_zip z JOIN months m USING (period) JOIN acs_income_info a ON z.fips = a.fips
  JOIN county_info c ON z.fips = c.fips JOIN state_info s ON c.state_fips = s.state_fips
),
pairs AS (
  SELECT p.period, b.period AS before FROM months p JOIN months b ON b.day = last_day(p.day - INTERVAL 1 YEAR)
),
asked AS (
  SELECT period, 'affordability_index' AS what, period AS v_at, period AS r_at FROM pairs
  UNION ALL SELECT period, 'year_ago_index', before, before FROM pairs
  UNION ALL SELECT period, 'values_only_index', period, before FROM pairs
  UNION ALL SELECT period, 'rents_only_index', before, period FROM pairs
),
scores AS (
  SELECT a.period, v.zip, a.what,
    list_sort(list(100.0::DOUBLE / (0.6::DOUBLE * (v.v / v.income) + 0.4::DOUBLE * (i.fmr_2br * 12.0::DOUBLE / v.income)))) AS l
  FROM asked a JOIN valued v ON v.period = a.v_at JOIN in_force i ON i.period = a.r_at AND i.fips = v.fips
  WHERE v.income <> 0 AND v.v IS NOT NULL AND i.fmr_2br IS NOT NULL GROUP BY ALL
),
means AS (
  SELECT period, zip, what, list_reduce(l, lambda a, b: a + b, 0.0::DOUBLE) / len(l) AS index_ FROM scores
),
wide AS (
  SELECT period, zip, max(index_) FILTER (what = 'affordability_index') AS affordability_index,
    max(index_) FILTER (what = 'year_ago_index') AS year_ago_index,
    max(index_) FILTER (what = 'values_only_index') AS values_only_index,
    max(index_) FILTER (what = 'rents_only_index') AS rents_only_index
  FROM means GROUP BY period, zip
)
SELECT * FROM wide WHERE affordability_index IS NOT NULL AND year_ago_index IS NOT NULL
