-- The metric history with NaN as null.
SELECT metric_name, created_at, if(isnan(metric_value), NULL, metric_value) AS metric_value FROM model_metrics
