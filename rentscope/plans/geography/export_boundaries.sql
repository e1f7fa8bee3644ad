WITH cleaned AS (
    SELECT *, [ring FOR ring IN [[v FOR v IN raw IF isfinite(v.lon) AND isfinite(v.lat)] FOR raw IN rings]
               IF len(ring) > 0] AS usable
    FROM boundaries
), spread AS (
    SELECT *, [v.lon FOR v IN flatten(usable)] AS lons, [v.lat FOR v IN flatten(usable)] AS lats FROM cleaned
)
SELECT region_file, id AS boundary_id, name, admin_level,
       coalesce(len(usable), 0)::INTEGER AS ring_count, coalesce(len(lons), 0)::INTEGER AS vertex_count,
       list_min(lons) AS min_lon, list_min(lats) AS min_lat, list_max(lons) AS max_lon, list_max(lats) AS max_lat
FROM spread
