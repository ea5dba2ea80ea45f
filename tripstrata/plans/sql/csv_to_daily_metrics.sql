SELECT * FROM export_metrics
