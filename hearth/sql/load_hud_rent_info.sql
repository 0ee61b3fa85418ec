SELECT hud_area_name, fips, fmr_1br, fmr_2br, fmr_3br FROM hud_rent_info
