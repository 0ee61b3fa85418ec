, missing AS (
  SELECT state, county, count(DISTINCT zip) AS zips FROM home_clean WHERE fips IS NULL GROUP BY state, county
),
compared AS (
  SELECT m.state, m.county, m.zips, x.county AS suggested_county, x.fips AS suggested_fips,
    CAST(levenshtein(strip_accents(m.county), strip_accents(x.county)) AS INTEGER) AS distance
  FROM missing m LEFT JOIN crosswalk x ON m.state = x.state AND x.fips <> '00000'
)
SELECT * FROM compared
QUALIFY row_number() OVER (PARTITION BY state, county ORDER BY distance, suggested_county, suggested_fips) = 1
