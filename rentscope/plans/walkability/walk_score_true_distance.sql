WITH points AS {{listing_points}},
legacy AS {{scored_points}},
distances AS (SELECT *, true_m AS distance_m FROM {{poi_distances}})
SELECT id, walk_score AS legacy_walk_score, 6.67 * coalesce(sum(earned), 0) AS true_walk_score
FROM legacy LEFT JOIN {{category_sums}} USING (longitude, latitude)
GROUP BY ALL
