SELECT created_at, 'low_r2' AS reason, min(metric_value) AS r2
FROM model_metrics
WHERE metric_name = 'current_r2' AND metric_value < 0.805 AND NOT isnan(metric_value)
GROUP BY created_at
UNION
SELECT created_at, if(metric_name = 'dataset_drift_binary', 'dataset_drift', 'target_drift'), NULL
FROM model_metrics
WHERE metric_name IN ('dataset_drift_binary', 'target_drift_detected')
  AND (metric_status OR (metric_status IS NULL AND metric_value = 1))
