SELECT CAST(count(*) AS BIGINT) AS joined_rows,
  CAST(count(*) - count(affordability_index) AS BIGINT) AS unscored_rows,
  CAST(count(affordability_index) - count(DISTINCT CASE WHEN affordability_index IS NOT NULL THEN zip END) AS BIGINT) AS repeated_zip_rows,
  CAST(count(DISTINCT CASE WHEN affordability_index IS NOT NULL THEN zip END) AS BIGINT) AS scored_zips
FROM scored_raw
