SELECT 'home_values' AS table_name, 'regionname' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(regionname) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM home_values)) AS BIGINT) AS repeated_rows
FROM home_values
UNION ALL
SELECT 'home_values' AS table_name, 'city' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(city) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM home_values)) AS BIGINT) AS repeated_rows
FROM home_values
UNION ALL
SELECT 'home_values' AS table_name, 'state' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(state) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM home_values)) AS BIGINT) AS repeated_rows
FROM home_values
UNION ALL
SELECT 'home_values' AS table_name, 'metro' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(metro) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM home_values)) AS BIGINT) AS repeated_rows
FROM home_values
UNION ALL
SELECT 'home_values' AS table_name, 'countyname' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(countyname) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM home_values)) AS BIGINT) AS repeated_rows
FROM home_values
UNION ALL
SELECT 'home_values' AS table_name, 'm2024_12_31' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(m2024_12_31) AS BIGINT) AS nulls, CAST(sum(CASE WHEN m2024_12_31 IS NOT NULL AND NOT regexp_full_match(regexp_replace(m2024_12_31, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 0 END) AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM home_values)) AS BIGINT) AS repeated_rows
FROM home_values
UNION ALL
SELECT 'fair_market_rents' AS table_name, 'stusps' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(stusps) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fair_market_rents)) AS BIGINT) AS repeated_rows
FROM fair_market_rents
UNION ALL
SELECT 'fair_market_rents' AS table_name, 'countyname' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(countyname) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fair_market_rents)) AS BIGINT) AS repeated_rows
FROM fair_market_rents
UNION ALL
SELECT 'fair_market_rents' AS table_name, 'hud_area_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(hud_area_name) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fair_market_rents)) AS BIGINT) AS repeated_rows
FROM fair_market_rents
UNION ALL
SELECT 'fair_market_rents' AS table_name, 'fips' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(fips) AS BIGINT) AS nulls, CAST(sum(CASE WHEN fips IS NOT NULL AND NOT regexp_full_match(regexp_replace(fips, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 0 END) AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fair_market_rents)) AS BIGINT) AS repeated_rows
FROM fair_market_rents
UNION ALL
SELECT 'fair_market_rents' AS table_name, 'fmr_1' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(fmr_1) AS BIGINT) AS nulls, CAST(sum(CASE WHEN fmr_1 IS NOT NULL AND NOT regexp_full_match(regexp_replace(fmr_1, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 0 END) AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fair_market_rents)) AS BIGINT) AS repeated_rows
FROM fair_market_rents
UNION ALL
SELECT 'fair_market_rents' AS table_name, 'fmr_2' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(fmr_2) AS BIGINT) AS nulls, CAST(sum(CASE WHEN fmr_2 IS NOT NULL AND NOT regexp_full_match(regexp_replace(fmr_2, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 0 END) AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fair_market_rents)) AS BIGINT) AS repeated_rows
FROM fair_market_rents
UNION ALL
SELECT 'fair_market_rents' AS table_name, 'fmr_3' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(fmr_3) AS BIGINT) AS nulls, CAST(sum(CASE WHEN fmr_3 IS NOT NULL AND NOT regexp_full_match(regexp_replace(fmr_3, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 0 END) AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fair_market_rents)) AS BIGINT) AS repeated_rows
FROM fair_market_rents
UNION ALL
SELECT 'parse_income_payloads' AS table_name, 'NAME' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count("NAME") AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT response_id, position, "NAME", "B19013_001E", state, county FROM income_records)) AS BIGINT) AS repeated_rows
FROM income_records
UNION ALL
SELECT 'parse_income_payloads' AS table_name, 'B19013_001E' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count("B19013_001E") AS BIGINT) AS nulls, CAST(sum(CASE WHEN "B19013_001E" IS NOT NULL AND NOT regexp_full_match(regexp_replace("B19013_001E", '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 0 END) AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT response_id, position, "NAME", "B19013_001E", state, county FROM income_records)) AS BIGINT) AS repeated_rows
FROM income_records
UNION ALL
SELECT 'parse_income_payloads' AS table_name, 'state' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(state) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT response_id, position, "NAME", "B19013_001E", state, county FROM income_records)) AS BIGINT) AS repeated_rows
FROM income_records
UNION ALL
SELECT 'parse_income_payloads' AS table_name, 'county' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - count(county) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS unparseable,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT response_id, position, "NAME", "B19013_001E", state, county FROM income_records)) AS BIGINT) AS repeated_rows
FROM income_records
