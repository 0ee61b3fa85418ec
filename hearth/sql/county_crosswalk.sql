SELECT state, county, fips FROM crosswalk
