SELECT DISTINCT state, county FROM home_clean WHERE fips IS NULL
ORDER BY state NULLS LAST, county NULLS LAST LIMIT 10
