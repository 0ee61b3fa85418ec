, burden AS (
  SELECT zip,
    CASE WHEN median_household_income = 0 THEN (CASE WHEN fmr_1br > 0 THEN 'inf'::DOUBLE WHEN fmr_1br < 0 THEN -'inf'::DOUBLE END)
         ELSE fmr_1br * 12.0::DOUBLE / median_household_income END AS r1,
    CASE WHEN median_household_income = 0 THEN (CASE WHEN fmr_2br > 0 THEN 'inf'::DOUBLE WHEN fmr_2br < 0 THEN -'inf'::DOUBLE END)
         ELSE fmr_2br * 12.0::DOUBLE / median_household_income END AS r2,
    CASE WHEN median_household_income = 0 THEN (CASE WHEN fmr_3br > 0 THEN 'inf'::DOUBLE WHEN fmr_3br < 0 THEN -'inf'::DOUBLE END)
         ELSE fmr_3br * 12.0::DOUBLE / median_household_income END AS r3
  FROM metrics_join
),
lists AS (
  SELECT zip,
    list_sort(list(r1) FILTER (WHERE r1 IS NOT NULL)) AS l1,
    list_sort(list(r2) FILTER (WHERE r2 IS NOT NULL)) AS l2,
    list_sort(list(r3) FILTER (WHERE r3 IS NOT NULL)) AS l3,
    count(*) AS n
  FROM burden GROUP BY zip
),
means AS (
  SELECT zip,
    CASE WHEN len(l1) > 0 THEN list_reduce(l1, lambda a, b: a + b, 0.0::DOUBLE) / len(l1) END AS m1,
    CASE WHEN len(l2) > 0 THEN list_reduce(l2, lambda a, b: a + b, 0.0::DOUBLE) / len(l2) END AS m2,
    CASE WHEN len(l3) > 0 THEN list_reduce(l3, lambda a, b: a + b, 0.0::DOUBLE) / len(l3) END AS m3,
    n
  FROM lists
)
SELECT zip,
  CASE WHEN isnan(m1) THEN NULL ELSE m1 END AS rent_1br_to_income,
  CASE WHEN isnan(m2) THEN NULL ELSE m2 END AS rent_2br_to_income,
  CASE WHEN isnan(m3) THEN NULL ELSE m3 END AS rent_3br_to_income,
  CAST(n AS BIGINT) AS rows
FROM means
