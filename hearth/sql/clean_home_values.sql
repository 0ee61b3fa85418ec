SELECT zip, city, state, metro, county, median_home_value, fips FROM home_clean
