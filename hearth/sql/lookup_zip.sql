, wanted AS (
  SELECT l.zip_text FROM lookups_dedup l WHERE l.zip_text IN (SELECT zip FROM view_records)
  GROUP BY l.zip_text ORDER BY count(*) DESC, l.zip_text LIMIT 1
)
SELECT * FROM lookup_rows WHERE zip = (SELECT zip_text FROM wanted)
