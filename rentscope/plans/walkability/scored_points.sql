-- The caller's "points" with their walk score, which is null for an unusable position.
WITH distances AS (SELECT *, exchanged_m AS distance_m FROM {{poi_distances}}),
totals AS (SELECT longitude, latitude, 6.67 * sum(earned) AS total FROM {{category_sums}} GROUP BY ALL)
SELECT points.*, if(abs(longitude) <= 180 AND abs(latitude) <= 90, coalesce(total, 0), NULL) AS walk_score
FROM points LEFT JOIN totals USING (longitude, latitude)
