SELECT *
FROM {{metric_values}}
WHERE metric_name IN ('current_r2', 'reference_r2') AND metric_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric_name ORDER BY created_at DESC, metric_value DESC) = 1
