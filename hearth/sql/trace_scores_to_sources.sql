, homes_given AS (
  SELECT regexp_replace(regionname, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS zip_s, regionid, m2024_12_31 AS figure FROM home_values
),
homes_named AS (
  SELECT coalesce(CASE WHEN regexp_full_match(zip_s, '[0-9]+') THEN regexp_replace(zip_s, '^0+(.)', '\1') ELSE zip_s END, 'nan') AS zip,
    regionid, figure
  FROM homes_given
),
rents_given AS (
  SELECT fips, fmr_2, CASE WHEN regexp_full_match(regexp_replace(fips, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(regexp_replace(fips, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS fips_x,
    CASE WHEN regexp_full_match(regexp_replace(fmr_2, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(regexp_replace(fmr_2, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS DOUBLE) END AS fmr_2br
  FROM fair_market_rents
),
rents_named AS (
  SELECT fips AS record, fmr_2, fmr_2br,
    CASE WHEN fips_x IS NULL OR isinf(fips_x) OR isnan(fips_x) THEN '00000'
         ELSE CASE WHEN fips_x >= 1e9 THEN CAST(CAST(floor(fips_x / 100000.0) AS HUGEINT) AS VARCHAR)
                   ELSE lpad(CAST(CAST(floor(fips_x / 100000.0) AS HUGEINT) AS VARCHAR), 5, '0') END END AS fips
  FROM rents_given
),
with_index AS (
  SELECT DISTINCT zip, fips, fmr_2br FROM scored_rows WHERE affordability_index IS NOT NULL
)
SELECT zip, 'home_values' AS source, CAST(regionid AS VARCHAR) AS record, figure AS raw_value
FROM homes_named WHERE zip IN (SELECT zip FROM affordability_metrics)
UNION SELECT w.zip, 'fair_market_rents', r.record, r.fmr_2
FROM with_index w JOIN rents_named r ON w.fips = r.fips AND w.fmr_2br = r.fmr_2br
UNION SELECT w.zip, 'income_responses', CAST(i.response_id AS VARCHAR), i."B19013_001E"
FROM with_index w JOIN (
  SELECT response_id, "B19013_001E",
    CASE WHEN length(state) >= 2 THEN state ELSE lpad(state, 2, '0') END
      || CASE WHEN length(county) >= 3 THEN county ELSE lpad(county, 3, '0') END AS fips
  FROM income_records) i ON w.fips = i.fips
