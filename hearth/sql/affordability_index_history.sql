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
hl_join AS (
  SELECT z.period, z.zip, z.median_home_value, h.fmr_2br, a.median_household_income
  FROM hl_zip z
  JOIN hud_rent_info h ON z.fips = h.fips
  JOIN acs_income_info a ON z.fips = a.fips
  JOIN county_info c ON z.fips = c.fips
  JOIN state_info s ON c.state_fips = s.state_fips
),
hl_ratio AS (
  SELECT period, zip,
    CASE WHEN median_household_income = 0 THEN median_home_value * (CASE WHEN CAST(median_household_income AS VARCHAR) LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END)
         ELSE median_home_value / median_household_income END AS pti_n,
    CASE WHEN median_household_income = 0 THEN (fmr_2br * 12.0::DOUBLE) * (CASE WHEN CAST(median_household_income AS VARCHAR) LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END)
         ELSE (fmr_2br * 12.0::DOUBLE) / median_household_income END AS rti_n
  FROM hl_join
),
hl_w AS (
  SELECT period, zip,
    CASE WHEN isnan(0.6::DOUBLE * (CASE WHEN isnan(pti_n) THEN NULL ELSE pti_n END) + 0.4::DOUBLE * (CASE WHEN isnan(rti_n) THEN NULL ELSE rti_n END)) THEN NULL
         ELSE 0.6::DOUBLE * (CASE WHEN isnan(pti_n) THEN NULL ELSE pti_n END) + 0.4::DOUBLE * (CASE WHEN isnan(rti_n) THEN NULL ELSE rti_n END) END AS raw_score
  FROM hl_ratio
),
hl_idx AS (
  SELECT period, zip,
    CASE WHEN raw_score = 0 THEN 100.0::DOUBLE * (CASE WHEN CAST(raw_score AS VARCHAR) LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END) ELSE 100.0::DOUBLE / raw_score END AS idx
  FROM hl_w
),
hl_mean AS (
  SELECT period, zip, list_sort(list(idx)) AS l
  FROM hl_idx WHERE idx IS NOT NULL GROUP BY period, zip
),
hl_m AS (
  SELECT period, zip, list_reduce(l, lambda a, b: a + b, 0.0::DOUBLE) / len(l) AS m FROM hl_mean
),
hl_metrics AS (
  SELECT period, zip, CASE WHEN isnan(m) THEN NULL ELSE m END AS affordability_index FROM hl_m
),
hl_p AS (
  SELECT *,
    CASE WHEN affordability_index IS NULL THEN NULL
         ELSE ((rank() OVER (PARTITION BY period, affordability_index IS NULL ORDER BY affordability_index) - 1)
               + (count(*) OVER (PARTITION BY period, affordability_index) + 1) / 2.0::DOUBLE)
              / count(affordability_index) OVER (PARTITION BY period) END AS p
  FROM hl_metrics
),
history AS (
  SELECT period, zip, affordability_index,
    CAST(CASE WHEN p IS NULL THEN NULL WHEN p <= 0.1::DOUBLE THEN 1 WHEN p <= 0.4::DOUBLE THEN 2
              WHEN p <= 0.6::DOUBLE THEN 3 WHEN p <= 0.9::DOUBLE THEN 4 ELSE 5 END AS INTEGER) AS affordability_tier
  FROM hl_p
)
SELECT * FROM history
