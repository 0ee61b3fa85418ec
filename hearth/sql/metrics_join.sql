SELECT * FROM metrics_join
