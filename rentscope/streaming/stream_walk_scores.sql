SELECT id, record_id, longitude, latitude, walk_score FROM {{listing_points}} JOIN {{score_new_listings}} USING (id)
