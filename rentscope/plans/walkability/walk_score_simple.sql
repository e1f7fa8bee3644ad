WITH points AS {{listing_points}},
nearest AS (
    SELECT longitude, latitude, category, min(exchanged_m) AS nearest_m
    FROM {{poi_distances}}
    WHERE exchanged_m <= 2000
    GROUP BY ALL
), sums AS (
    SELECT id, category, nearest_m, coalesce(6.67 * simple_weight * exp(-pow(nearest_m / 800, 5)), 0) AS points
    FROM (SELECT * FROM points, {{category_weights}}) LEFT JOIN nearest USING (longitude, latitude, category)
)
SELECT *, sum(points) OVER (PARTITION BY id) AS simple_score FROM sums
