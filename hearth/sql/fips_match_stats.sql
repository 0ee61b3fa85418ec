SELECT CAST(count(fips) AS BIGINT) AS matched, CAST(count(*) - count(fips) AS BIGINT) AS unmatched FROM home_matched
