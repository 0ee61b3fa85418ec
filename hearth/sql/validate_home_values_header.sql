SELECT 'm2024_12_31' AS latest_period,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'home_values'
        AND regexp_full_match(column_name, 'm[0-9]{4}_[0-9]{2}_[0-9]{2}')) AS INTEGER) AS period_columns,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN regexp_full_match(regexp_replace(m2024_12_31, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 0 ELSE 1 END) AS BIGINT) AS blank_latest
FROM home_values
