WITH points AS {{listing_points}},
nearest AS (
    SELECT longitude, latitude,
           min({distance_m: exchanged_m, feature_id: feature_id, poi_type: poi_type, category: category}, 100) AS pois
    FROM {{poi_distances}}
    GROUP BY ALL
), listed AS (
    SELECT id, generate_subscripts(pois, 1)::INTEGER AS nth, unnest(pois, recursive := true)
    FROM points JOIN nearest USING (longitude, latitude)
)
SELECT id, nth, feature_id, poi_type, category, distance_m FROM listed
