SELECT state, CAST(count(fips) AS BIGINT) AS matched, CAST(count(*) - count(fips) AS BIGINT) AS unmatched,
  count(fips) / count(*)::DOUBLE AS match_rate
FROM home_matched GROUP BY state
