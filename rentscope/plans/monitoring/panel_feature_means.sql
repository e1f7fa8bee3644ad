SELECT feature, created_at,
       max(metric_value) FILTER (metric_name = feature || '_current_mean') AS current_mean,
       max(metric_value) FILTER (metric_name = feature || '_reference_mean') AS reference_mean
FROM {{metric_values}} JOIN unnest(['bedrooms', 'bathrooms', 'walk_score']) AS features (feature)
  ON metric_name IN (feature || '_current_mean', feature || '_reference_mean')
GROUP BY feature, created_at
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY created_at DESC) <= 50
