SELECT run_at, column_name,
       avg(x) FILTER (side = 'reference' AND NOT isnan(x)) AS reference_mean,
       avg(x) FILTER (side = 'current' AND NOT isnan(x)) AS current_mean,
       count(*) FILTER (side = 'current' AND NOT isnan(x)) AS current_count,
       count(*) FILTER (side = 'current' AND (x IS NULL OR isnan(x))) AS current_nulls
FROM {{monitored_values}}
GROUP BY ALL
