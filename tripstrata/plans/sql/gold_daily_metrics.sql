SELECT * FROM metrics
