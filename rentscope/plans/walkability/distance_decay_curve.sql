WITH points AS {{listing_points}},
nearest AS (SELECT longitude, latitude, min(exchanged_m) AS metres FROM {{poi_distances}} GROUP BY ALL),
curve AS (SELECT step::INTEGER AS point_no, step * 2000 / 499 AS distance_m FROM range(500) AS steps (step))
SELECT point_no, distance_m, exp(-pow(distance_m / 800, 5)) AS decay, count(id) AS listings_within
FROM curve LEFT JOIN (SELECT * FROM points JOIN nearest USING (longitude, latitude)) ON metres <= distance_m
GROUP BY ALL
