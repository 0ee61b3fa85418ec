, grouped AS (
  SELECT zip, count(*) AS variants,
    count(DISTINCT city) > 1 OR (count(city) > 0 AND count(city) < count(*)) AS d_city,
    count(DISTINCT metro) > 1 OR (count(metro) > 0 AND count(metro) < count(*)) AS d_metro,
    count(DISTINCT median_home_value) > 1 OR (count(median_home_value) > 0 AND count(median_home_value) < count(*)) AS d_value,
    count(DISTINCT fips) > 1 OR (count(fips) > 0 AND count(fips) < count(*)) AS d_fips
  FROM zip_info GROUP BY zip HAVING count(*) > 1
)
SELECT zip, CAST(variants AS BIGINT) AS variants,
  list_sort(list_filter([CASE WHEN d_city THEN 'city' END, CASE WHEN d_metro THEN 'metro' END,
    CASE WHEN d_value THEN 'median_home_value' END, CASE WHEN d_fips THEN 'fips' END], lambda x: x IS NOT NULL)) AS fields
FROM grouped
