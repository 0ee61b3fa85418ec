SELECT state_fips, state_name FROM state_info
