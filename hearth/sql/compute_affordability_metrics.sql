SELECT * FROM affordability_metrics
