, ranked AS (
  SELECT fips, median_household_income, response_id, fetched_at,
    row_number() OVER (PARTITION BY fips ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
  FROM income_rows WHERE fips IS NOT NULL
)
SELECT fips, median_household_income, response_id, fetched_at FROM ranked WHERE rn = 1
