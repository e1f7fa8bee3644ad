-- Every pair of a usable position in the caller's "points" and a POI, with the exchanged and the true distance.
SELECT longitude, latitude, feature_id, poi_type, category,
       pow(sin(radians(lon - longitude) / 2), 2) AS by_lon, pow(sin(radians(lat - latitude) / 2), 2) AS by_lat,
       12742000 * asin(sqrt(least(abs(by_lon + cos(radians(longitude)) * cos(lon_rad) * by_lat), 1))) AS exchanged_m,
       12742000 * asin(sqrt(least(by_lat + cos(radians(latitude)) * cos(lat_rad) * by_lon, 1))) AS true_m
FROM (SELECT DISTINCT longitude, latitude FROM points WHERE abs(longitude) <= 180 AND abs(latitude) <= 90),
     {{build_poi_table}}
