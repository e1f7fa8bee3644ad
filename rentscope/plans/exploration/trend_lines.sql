SELECT x_name, y_name, pair_count, slope, intercept, correlation * correlation AS r2
FROM {{column_pairs}}
WHERE (y_name = 'price' AND x_name IN ('bathrooms', 'bedrooms', 'walk_score'))
   OR (y_name = 'bathrooms' AND x_name = 'bedrooms')
