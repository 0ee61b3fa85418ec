, counts AS (
  SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, zip_text, count(DISTINCT request_id) AS requests
  FROM lookup_answers WHERE found GROUP BY ALL
)
SELECT * FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, zip_text ASC) AS INTEGER) AS rank,
    zip_text, CAST(requests AS BIGINT) AS requests
  FROM counts) WHERE rank <= 10
