SELECT fips, state_fips, county_fips, county_full_name, county_name, state_name, median_household_income FROM income_clean
