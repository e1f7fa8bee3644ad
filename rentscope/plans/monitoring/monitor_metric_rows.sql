WITH drift AS {{dataset_drift}},
metrics (run_at, metric_name, metric_category, metric_value, metric_status) AS (
    SELECT run_at, side || unnest(['_r2', '_rmse', '_mean_error', '_mean_abs_error']), 'performance',
           unnest([r2, rmse, mean_error, mean_abs_error]), NULL::BOOLEAN
    FROM {{regression_quality}}
    WHERE side IN ('reference', 'current')
    UNION ALL
    SELECT run_at, column_name || unnest(['_reference_mean', '_current_mean', '_current_count', '_current_nulls']),
           'quality', unnest([reference_mean, current_mean, current_count, current_nulls]), NULL
    FROM {{data_quality}}
    WHERE column_name IN ('walk_score', 'bedrooms', 'bathrooms')
    UNION ALL SELECT run_at, 'prediction_drift_score', 'prediction_drift', target_drift_score, NULL FROM drift
    UNION ALL SELECT run_at, 'prediction_drift_detected', 'prediction_drift', NULL, target_drift_detected FROM drift
    UNION ALL SELECT run_at, 'target_drift_score', 'drift', target_drift_score, NULL FROM drift
    UNION ALL SELECT run_at, 'target_drift_detected', 'drift', NULL, target_drift_detected FROM drift
    UNION ALL SELECT run_at, 'share_of_drifted_columns', 'drift', share_of_drifted_columns, NULL FROM drift
    UNION ALL SELECT run_at, 'dataset_drift_binary', 'drift', NULL, dataset_drift_binary FROM drift
)
SELECT run_at AS created_at, * EXCLUDE (run_at) FROM metrics WHERE run_at IN (SELECT run_at FROM drift)
