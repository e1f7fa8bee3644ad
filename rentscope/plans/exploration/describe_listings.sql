SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM unnest(['bedrooms', 'bathrooms', 'longitude', 'latitude', 'price']) AS described (column_name)
LEFT JOIN {{numeric_values}} USING (column_name)
GROUP BY ALL
