SELECT hud_area_name, fips, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT DISTINCT hud_area_name, fips, fmr_1br, fmr_2br, fmr_3br FROM rents_clean)
WHERE hud_area_name IS NOT NULL AND fips IS NOT NULL
GROUP BY hud_area_name, fips HAVING count(*) > 1
