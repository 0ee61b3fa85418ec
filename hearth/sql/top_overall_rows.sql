SELECT CAST(row_number() OVER (ORDER BY affordability_index DESC NULLS LAST, zip ASC NULLS LAST, fips ASC NULLS LAST,
         fmr_2br ASC NULLS LAST, fmr_1br ASC NULLS LAST, fmr_3br ASC NULLS LAST) AS INTEGER) AS rank,
  zip, city, state_name, county_name, fips, price_to_income_ratio, annual_rent_to_income_ratio, rent_to_home_value_ratio, affordability_index
FROM scored_raw
ORDER BY rank LIMIT 20
