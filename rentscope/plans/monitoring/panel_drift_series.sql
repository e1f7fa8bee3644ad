SELECT metric_name,
       row_number() OVER (PARTITION BY metric_name ORDER BY created_at DESC, metric_value DESC NULLS LAST) AS nth,
       created_at, metric_value
FROM {{metric_values}}
QUALIFY metric_name = 'target_drift_score' OR (metric_name = 'share_of_drifted_columns' AND nth <= 50)
