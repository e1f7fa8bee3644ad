SELECT run_at, count(*) FILTER (drifted) / 7 AS share_of_drifted_columns,
       count(*) FILTER (drifted) >= 4 AS dataset_drift_binary,
       any_value(drift_score) FILTER (column_name = 'target') AS target_drift_score,
       any_value(drifted) FILTER (column_name = 'target') AS target_drift_detected
FROM {{column_drift}}
GROUP BY run_at
