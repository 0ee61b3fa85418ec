, multi AS (
  SELECT state, county, list_sort(list(DISTINCT fips)) AS codes FROM crosswalk GROUP BY state, county HAVING count(DISTINCT fips) > 1
)
SELECT m.state, m.county, m.codes,
  CAST((SELECT count(*) FROM home_rows h WHERE h.state = m.state AND h.county = m.county) AS BIGINT) AS zip_rows
FROM multi m
