SELECT * FROM affordability_view
