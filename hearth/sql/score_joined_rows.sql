SELECT zip, city, fips, median_home_value, fmr_1br, fmr_2br, fmr_3br, median_household_income, county_name, state_name, price_to_income_ratio, annual_rent_to_income_ratio, rent_to_home_value_ratio, affordability_index, affordability_percentile FROM scored_rows
