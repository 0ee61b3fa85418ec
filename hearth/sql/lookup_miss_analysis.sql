, known AS (SELECT DISTINCT zip FROM lookup_rows),
misses AS (
  SELECT request_id, zip_text, regexp_replace(zip_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS s,
    regexp_replace(regexp_replace(zip_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '^0+(.)', '\1') AS z,
    regexp_replace(regexp_replace(split_part(zip_text, '-', 1), '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '^0+(.)', '\1') AS p
  FROM lookup_answers WHERE NOT found
)
SELECT request_id, zip_text,
  CASE WHEN zip_text IS NULL OR s = '' THEN 'blank'
       WHEN s IN (SELECT zip FROM known) THEN 'white_space'
       WHEN z IN (SELECT zip FROM known) THEN 'leading_zeros'
       WHEN strpos(zip_text, '-') > 0 AND p IN (SELECT zip FROM known) THEN 'zip_plus4'
       WHEN NOT regexp_full_match(s, '[0-9]+') THEN 'not_digits'
       ELSE 'unknown_zip' END AS cause
FROM misses
