-- Cleaning, warehouse tables, metrics join, scoring and view of the affordability
-- warehouse, over the raw tables home_values, fair_market_rents and income_responses.
-- The current home value is the newest month column, m2024_12_31.
WITH
hv_raw AS (
  SELECT regionname, city, state, metro, countyname, m2024_12_31 AS period_value FROM home_values
),
hv_strip AS (
  SELECT
    regexp_replace(regionname, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS zip_s,
    regexp_replace(city, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS city_s,
    regexp_replace(state, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS state_s,
    regexp_replace(metro, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS metro_s,
    regexp_replace(countyname, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS county_s,
    regexp_replace(period_value, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS value_s
  FROM hv_raw
),
home_rows AS (
  SELECT
    coalesce(CASE WHEN regexp_full_match(zip_s, '[0-9]+') THEN regexp_replace(zip_s, '^0+(.)', '\1') ELSE zip_s END, 'nan') AS zip,
    coalesce(city_s, 'nan') AS city,
    coalesce(lower(state_s), 'nan') AS state,
    coalesce(metro_s, 'nan') AS metro,
    coalesce(regexp_replace(lower(county_s), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 'nan') AS county,
    CASE WHEN regexp_full_match(value_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value_s AS DOUBLE) END AS median_home_value
  FROM hv_strip
),
fmr_strip AS (
  SELECT
    regexp_replace(stusps, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS state_s,
    regexp_replace(countyname, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS county_s,
    hud_area_name,
    regexp_replace(fips, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS fips_s,
    regexp_replace(fmr_1, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS fmr_1_s,
    regexp_replace(fmr_2, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS fmr_2_s,
    regexp_replace(fmr_3, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS fmr_3_s
  FROM fair_market_rents
),
fmr_parsed AS (
  SELECT
    coalesce(lower(state_s), 'nan') AS state,
    coalesce(regexp_replace(lower(county_s), '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 'nan') AS county,
    hud_area_name,
    CASE WHEN regexp_full_match(fips_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fips_s AS DOUBLE) END AS fips_x,
    CASE WHEN regexp_full_match(fmr_1_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fmr_1_s AS DOUBLE) END AS fmr_1br,
    CASE WHEN regexp_full_match(fmr_2_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fmr_2_s AS DOUBLE) END AS fmr_2br,
    CASE WHEN regexp_full_match(fmr_3_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(fmr_3_s AS DOUBLE) END AS fmr_3br
  FROM fmr_strip
),
fmr_fips AS (
  SELECT state, county, hud_area_name,
    CASE WHEN fips_x IS NULL OR isinf(fips_x) OR isnan(fips_x) THEN NULL
         ELSE CAST(CAST(floor(fips_x / 100000.0) AS HUGEINT) AS VARCHAR) END AS fips_t,
    fmr_1br, fmr_2br, fmr_3br
  FROM fmr_parsed
),
rents_clean AS (
  SELECT DISTINCT state, county, hud_area_name,
    CASE WHEN fips_t IS NULL THEN '00000' WHEN length(fips_t) >= 5 THEN fips_t ELSE lpad(fips_t, 5, '0') END AS fips,
    fmr_1br, fmr_2br, fmr_3br
  FROM fmr_fips
),
crosswalk AS (
  SELECT DISTINCT state, county, fips FROM rents_clean
),
home_matched AS (
  SELECT h.zip, h.city, h.state, h.metro, h.county, h.median_home_value, x.fips
  FROM home_rows h LEFT JOIN crosswalk x ON h.state = x.state AND h.county = x.county
),
home_clean AS (
  SELECT DISTINCT * FROM home_matched
),
resp AS (
  SELECT response_id, fetched_at, status, body,
    CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda e: json_type(e) = 'ARRAY')), true)
         THEN TRY(json_transform(body, '[["VARCHAR"]]')) END AS doc
  FROM income_responses
),
resp_reason AS (
  SELECT response_id, fetched_at, status, doc, doc[1] AS header,
    CASE WHEN status IS NULL OR status <> 200 THEN 'status'
         WHEN doc IS NULL THEN 'not_json'
         WHEN doc[1] IS NULL
              OR coalesce(list_position(doc[1], 'NAME'), 0) = 0
              OR coalesce(list_position(doc[1], 'B19013_001E'), 0) = 0
              OR coalesce(list_position(doc[1], 'state'), 0) = 0
              OR coalesce(list_position(doc[1], 'county'), 0) = 0 THEN 'header'
    END AS reason
  FROM resp
),
income_records AS (
  SELECT r.response_id, CAST(i AS INTEGER) AS position,
    r.doc[i + 1][list_position(r.header, 'NAME')] AS "NAME",
    r.doc[i + 1][list_position(r.header, 'B19013_001E')] AS "B19013_001E",
    r.doc[i + 1][list_position(r.header, 'state')] AS state,
    r.doc[i + 1][list_position(r.header, 'county')] AS county,
    r.fetched_at
  FROM resp_reason r, range(1, len(r.doc)) t(i)
  WHERE r.reason IS NULL
),
income_strip AS (
  SELECT *,
    regexp_replace("B19013_001E", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS income_s,
    CASE WHEN strpos("NAME", ',') > 0 THEN substr("NAME", 1, strpos("NAME", ',') - 1) ELSE "NAME" END AS county_part,
    CASE WHEN strpos("NAME", ',') > 0 THEN substr("NAME", strpos("NAME", ',') + 1) END AS state_part
  FROM income_records
),
income_rows AS (
  SELECT
    CASE WHEN length(state) >= 2 THEN state ELSE lpad(state, 2, '0') END
      || CASE WHEN length(county) >= 3 THEN county ELSE lpad(county, 3, '0') END AS fips,
    state AS state_fips,
    county AS county_fips,
    "NAME" AS county_full_name,
    lower(regexp_replace(county_part, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS county_name,
    lower(regexp_replace(state_part, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS state_name,
    CASE WHEN regexp_full_match(income_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(income_s AS DOUBLE) END AS median_household_income,
    response_id, position, fetched_at
  FROM income_strip
),
income_clean AS (
  SELECT DISTINCT fips, state_fips, county_fips, county_full_name, county_name, state_name, median_household_income
  FROM income_rows
),
state_info AS (SELECT DISTINCT state_fips, state_name FROM income_clean),
county_info AS (SELECT DISTINCT fips, county_name, state_fips FROM income_clean),
zip_info AS (SELECT DISTINCT zip, city, metro, median_home_value, fips FROM home_clean),
hud_rent_info AS (SELECT DISTINCT hud_area_name, fips, fmr_1br, fmr_2br, fmr_3br FROM rents_clean),
acs_income_info AS (SELECT DISTINCT fips, median_household_income FROM income_clean),
affordability_tiers AS (
  SELECT * FROM (VALUES
    (1, 'Very Unaffordable', 'Less affordable than 90%% of zipcodes'),
    (2, 'Below Average Affordability', 'Between 10th and 40th percentile affordability'),
    (3, 'Average Affordability', 'Between 40th and 60th percentile affordability'),
    (4, 'Above Average Affordability', 'Between 60th and 90th percentile affordability'),
    (5, 'Very Affordable', 'More affordable than 90%% of zipcodes')
  ) t(tier_id, tier_name, description)
),
metrics_join AS (
  SELECT z.zip, z.city, z.fips, z.median_home_value, h.fmr_1br, h.fmr_2br, h.fmr_3br,
         a.median_household_income, c.county_name, s.state_name
  FROM zip_info z
  JOIN hud_rent_info h ON z.fips = h.fips
  JOIN acs_income_info a ON z.fips = a.fips
  JOIN county_info c ON z.fips = c.fips
  JOIN state_info s ON c.state_fips = s.state_fips
),
ratios_raw AS (
  SELECT *,
    CASE WHEN median_household_income = 0
         THEN median_home_value * (CASE WHEN CAST(median_household_income AS VARCHAR) LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END)
         ELSE median_home_value / median_household_income END AS pti_n,
    CASE WHEN median_household_income = 0
         THEN (fmr_2br * 12.0::DOUBLE) * (CASE WHEN CAST(median_household_income AS VARCHAR) LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END)
         ELSE (fmr_2br * 12.0::DOUBLE) / median_household_income END AS rti_n,
    CASE WHEN median_home_value = 0
         THEN (fmr_2br * 12.0::DOUBLE) * (CASE WHEN CAST(median_home_value AS VARCHAR) LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END)
         ELSE (fmr_2br * 12.0::DOUBLE) / median_home_value END AS rtv_n
  FROM metrics_join
),
ratios AS (
  SELECT * EXCLUDE (pti_n, rti_n, rtv_n),
    CASE WHEN isnan(pti_n) THEN NULL ELSE pti_n END AS price_to_income_ratio,
    CASE WHEN isnan(rti_n) THEN NULL ELSE rti_n END AS annual_rent_to_income_ratio,
    CASE WHEN isnan(rtv_n) THEN NULL ELSE rtv_n END AS rent_to_home_value_ratio
  FROM ratios_raw
),
weighted AS (
  SELECT *,
    CASE WHEN isnan(0.6::DOUBLE * price_to_income_ratio + 0.4::DOUBLE * annual_rent_to_income_ratio) THEN NULL
         ELSE 0.6::DOUBLE * price_to_income_ratio + 0.4::DOUBLE * annual_rent_to_income_ratio END AS raw_score
  FROM ratios
),
scored_raw AS (
  SELECT * EXCLUDE (raw_score),
    CASE WHEN raw_score = 0
         THEN 100.0::DOUBLE * (CASE WHEN CAST(raw_score AS VARCHAR) LIKE '-%' THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END)
         ELSE 100.0::DOUBLE / raw_score END AS affordability_index
  FROM weighted
),
scored_rows AS (
  SELECT *,
    CASE WHEN affordability_index IS NULL THEN NULL
         ELSE ((rank() OVER (PARTITION BY affordability_index IS NULL ORDER BY affordability_index) - 1)
               + (count(*) OVER (PARTITION BY affordability_index) + 1) / 2.0::DOUBLE)
              / count(affordability_index) OVER () END AS affordability_percentile
  FROM scored_raw
),
zip_lists AS (
  SELECT zip,
    list_sort(list(price_to_income_ratio) FILTER (WHERE price_to_income_ratio IS NOT NULL)) AS l_pti,
    list_sort(list(rent_to_home_value_ratio) FILTER (WHERE rent_to_home_value_ratio IS NOT NULL)) AS l_rtv,
    list_sort(list(annual_rent_to_income_ratio) FILTER (WHERE annual_rent_to_income_ratio IS NOT NULL)) AS l_rti,
    list_sort(list(affordability_index) FILTER (WHERE affordability_index IS NOT NULL)) AS l_idx
  FROM scored_rows
  WHERE affordability_index IS NOT NULL
  GROUP BY zip
),
zip_means_raw AS (
  SELECT zip,
    CASE WHEN len(l_pti) > 0 THEN list_reduce(l_pti, lambda a, b: a + b, 0.0::DOUBLE) / len(l_pti) END AS pti,
    CASE WHEN len(l_rtv) > 0 THEN list_reduce(l_rtv, lambda a, b: a + b, 0.0::DOUBLE) / len(l_rtv) END AS rtv,
    CASE WHEN len(l_rti) > 0 THEN list_reduce(l_rti, lambda a, b: a + b, 0.0::DOUBLE) / len(l_rti) END AS rti,
    CASE WHEN len(l_idx) > 0 THEN list_reduce(l_idx, lambda a, b: a + b, 0.0::DOUBLE) / len(l_idx) END AS idx
  FROM zip_lists
),
zip_means AS (
  SELECT zip,
    CASE WHEN isnan(pti) THEN NULL ELSE pti END AS price_to_income_ratio,
    CASE WHEN isnan(rtv) THEN NULL ELSE rtv END AS rent_to_home_value_ratio,
    CASE WHEN isnan(rti) THEN NULL ELSE rti END AS annual_rent_to_income_ratio,
    CASE WHEN isnan(idx) THEN NULL ELSE idx END AS affordability_index
  FROM zip_means_raw
),
zip_pct AS (
  SELECT *,
    CASE WHEN affordability_index IS NULL THEN NULL
         ELSE ((rank() OVER (PARTITION BY affordability_index IS NULL ORDER BY affordability_index) - 1)
               + (count(*) OVER (PARTITION BY affordability_index) + 1) / 2.0::DOUBLE)
              / count(affordability_index) OVER () END AS p
  FROM zip_means
),
affordability_metrics AS (
  SELECT zip, price_to_income_ratio, rent_to_home_value_ratio, annual_rent_to_income_ratio, affordability_index,
    CAST(CASE WHEN p IS NULL THEN NULL WHEN p <= 0.1::DOUBLE THEN 1 WHEN p <= 0.4::DOUBLE THEN 2
              WHEN p <= 0.6::DOUBLE THEN 3 WHEN p <= 0.9::DOUBLE THEN 4 ELSE 5 END AS INTEGER) AS affordability_tier
  FROM zip_pct
),
affordability_view AS (
  SELECT z.zip, z.city, s.state_name, z.median_home_value, h.fmr_1br, h.fmr_2br, h.fmr_3br,
         a.median_household_income, m.affordability_index, t.description
  FROM affordability_metrics m
  JOIN zip_info z ON m.zip = z.zip
  JOIN county_info c ON z.fips = c.fips
  JOIN state_info s ON c.state_fips = s.state_fips
  JOIN hud_rent_info h ON c.fips = h.fips
  JOIN acs_income_info a ON z.fips = a.fips
  JOIN affordability_tiers t ON m.affordability_tier = t.tier_id
),
view_records AS (
  SELECT zip, city, state_name, median_home_value, fmr_1br, fmr_2br, fmr_3br, median_household_income,
         affordability_index, description AS tier_description
  FROM affordability_view
),
lookup_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY zip ORDER BY fmr_2br ASC NULLS LAST, fmr_1br ASC NULLS LAST, fmr_3br ASC NULLS LAST) AS rn
    FROM view_records) WHERE rn = 1
),
ranked_view AS (
  SELECT CAST(row_number() OVER (PARTITION BY state_name ORDER BY affordability_index DESC NULLS LAST, zip ASC NULLS LAST,
           fmr_2br ASC NULLS LAST, fmr_1br ASC NULLS LAST, fmr_3br ASC NULLS LAST) AS INTEGER) AS rank, *
  FROM view_records
),
lookups_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM zip_lookups) WHERE rn = 1
),
lookup_answers AS (
  SELECT l.request_id, l.requested_at, l.zip_text, r.zip IS NOT NULL AS found,
         r.city, r.state_name, r.median_home_value, r.fmr_1br, r.fmr_2br, r.fmr_3br,
         r.median_household_income, r.affordability_index, r.tier_description
  FROM lookups_dedup l LEFT JOIN lookup_rows r ON l.zip_text = r.zip
),
rankings_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM ranking_requests) WHERE rn = 1
),
rankings_parsed AS (
  SELECT *, regexp_replace(state_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS state, regexp_replace(limit_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS limit_s FROM rankings_dedup
),
rankings_valid AS (
  SELECT request_id, state,
    CASE WHEN length(regexp_replace(limit_s, '^0+(.)', '\1')) > 9 THEN 2000000000 ELSE CAST(limit_s AS BIGINT) END AS lim
  FROM rankings_parsed
  WHERE state_text IS NOT NULL AND regexp_full_match(limit_s, '[0-9]+')
),
ranking_answers AS (
  SELECT v.request_id, r.*
  FROM rankings_valid v JOIN ranked_view r ON r.state_name = v.state AND r.rank <= v.lim
)
