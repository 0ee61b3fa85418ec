SELECT zip, city, metro, median_home_value, fips FROM zip_info
