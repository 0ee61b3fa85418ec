, texts AS (
  SELECT m2024_12_31 AS raw FROM home_values
  UNION ALL SELECT fmr_1 FROM fair_market_rents
  UNION ALL SELECT fmr_2 FROM fair_market_rents
  UNION ALL SELECT fmr_3 FROM fair_market_rents
  UNION ALL SELECT "B19013_001E" FROM income_records
)
SELECT raw,
  CASE WHEN regexp_full_match(regexp_replace(raw, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(raw, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS value,
  CAST(count(*) AS BIGINT) AS rows
FROM texts GROUP BY raw
