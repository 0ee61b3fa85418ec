SELECT state, county, hud_area_name, fips, fmr_1br, fmr_2br, fmr_3br FROM rents_clean
