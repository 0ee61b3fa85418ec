, names AS (SELECT DISTINCT state_name FROM state_info WHERE state_name IS NOT NULL),
texts AS (SELECT state_text, count(DISTINCT request_id) AS rows FROM ranking_requests GROUP BY state_text)
SELECT state_text, CAST(rows AS BIGINT) AS rows,
  coalesce(regexp_replace(state_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') IN (SELECT state_name FROM names), false) AS exact,
  coalesce(lower(regexp_replace(state_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) IN (SELECT state_name FROM names), false) AS folded
FROM texts
