, long AS (
  SELECT period, v FROM (SELECT COLUMNS('^m[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM home_values)
  UNPIVOT INCLUDE NULLS (v FOR period IN (COLUMNS(*)))
),
usable AS (
  SELECT period, sum(CASE WHEN regexp_full_match(regexp_replace(v, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 0 END) AS usable
  FROM long GROUP BY period
),
positions AS (
  SELECT column_name AS period, ordinal_position AS position
  FROM information_schema.columns WHERE table_name = 'home_values'
)
SELECT u.period, CAST(p.position AS INTEGER) AS position, CAST(u.usable AS BIGINT) AS usable,
  CAST((SELECT count(*) FROM home_values) - u.usable AS BIGINT) AS blank,
  u.period = (SELECT max(period) FROM usable) AS is_latest
FROM usable u JOIN positions p ON u.period = p.period
