, raw_fips AS (SELECT fips AS raw, count(*) AS rows FROM fair_market_rents GROUP BY fips),
parsed AS (
  SELECT raw, rows,
    CASE WHEN regexp_full_match(regexp_replace(raw, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(raw, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS x
  FROM raw_fips
),
floored AS (
  SELECT raw, rows, CASE WHEN x IS NULL OR isinf(x) OR isnan(x) THEN NULL
    ELSE CAST(CAST(floor(x / 100000.0) AS HUGEINT) AS VARCHAR) END AS t FROM parsed
)
SELECT raw, CASE WHEN t IS NULL THEN '00000' WHEN length(t) >= 5 THEN t ELSE lpad(t, 5, '0') END AS fips,
  CAST(rows AS BIGINT) AS rows
FROM floored
