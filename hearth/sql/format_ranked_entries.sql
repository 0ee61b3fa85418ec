, wanted AS (
  SELECT state FROM rankings_parsed WHERE state IN (SELECT state_name FROM view_records)
  GROUP BY state ORDER BY count(*) DESC, state LIMIT 1
)
SELECT rank,
  'Zip Code: ' || coalesce(zip, 'None') || ', City: ' || coalesce(city, 'None') || ', Affordability Index: ' ||
  CASE WHEN affordability_index IS NULL THEN 'None' WHEN affordability_index = 'inf'::DOUBLE THEN 'inf'
       WHEN affordability_index = -'inf'::DOUBLE THEN '-inf' ELSE printf('%.2f', affordability_index) END AS line
FROM ranked_view WHERE state_name = (SELECT state FROM wanted) AND rank <= 10
