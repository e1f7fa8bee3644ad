-- What each category earns among a position's 100 nearest POIs, by distance_m in the caller's "distances".
WITH nearest AS (
    SELECT longitude, latitude, category, distance_m
    FROM distances
    WHERE distance_m <= 2000
    QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY distance_m, feature_id, poi_type) <= 100
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY longitude, latitude, category ORDER BY distance_m) AS nth FROM nearest
)
SELECT longitude, latitude, category, sum(weights[nth] * exp(-pow(distance_m / 800, 5))) AS earned
FROM ranked JOIN {{category_weights}} USING (category)
GROUP BY ALL
