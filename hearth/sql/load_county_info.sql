SELECT fips, county_name, state_fips FROM county_info
