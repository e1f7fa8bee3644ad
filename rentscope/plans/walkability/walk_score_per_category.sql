WITH points AS {{listing_points}},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY longitude, latitude, category ORDER BY exchanged_m) AS nth
    FROM {{poi_distances}}
    WHERE exchanged_m <= 2000
), sums AS (
    SELECT id, category, 6.67 * coalesce(sum(weights[nth] * exp(-pow(exchanged_m / 800, 5))), 0) AS points
    FROM (SELECT * FROM points, {{category_weights}}) LEFT JOIN ranked USING (longitude, latitude, category)
    GROUP BY ALL
)
SELECT *, sum(points) OVER (PARTITION BY id) AS walk_score FROM sums
