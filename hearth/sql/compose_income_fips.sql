SELECT state, county,
  CASE WHEN length(state) >= 2 THEN state ELSE lpad(state, 2, '0') END
    || CASE WHEN length(county) >= 3 THEN county ELSE lpad(county, 3, '0') END AS fips,
  CAST(count(*) AS BIGINT) AS rows
FROM income_records GROUP BY state, county
