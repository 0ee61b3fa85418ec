SELECT request_id, rank, zip, city, state_name, median_home_value, fmr_1br, fmr_2br, fmr_3br,
  median_household_income, affordability_index, tier_description
FROM ranking_answers
