SELECT fips, median_household_income FROM acs_income_info
