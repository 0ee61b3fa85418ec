, wanted AS (
  SELECT state FROM rankings_parsed WHERE state IN (SELECT state_name FROM view_records)
  GROUP BY state ORDER BY count(*) DESC, state LIMIT 1
)
SELECT * FROM ranked_view WHERE state_name = (SELECT state FROM wanted) AND rank <= 10
