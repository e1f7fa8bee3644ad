-- One row per scored row and monitored column.
SELECT run_at, side,
       unnest(['bedrooms', 'bathrooms', 'longitude', 'latitude', 'walk_score', 'prediction', 'target']) AS column_name,
       unnest([bedrooms, bathrooms, longitude, latitude, walk_score, prediction, target]) AS x
FROM rent_predictions
