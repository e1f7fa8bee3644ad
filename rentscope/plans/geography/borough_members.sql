-- Every listing row with every borough that contains it, by casting a ray against all edges.
WITH shapes AS MATERIALIZED (SELECT row_number() OVER () AS shape_no, id, rings FROM boundaries WHERE admin_level = 8),
outlines AS (
    SELECT shape_no, id, ring_no, [v FOR v IN raw IF isfinite(v.lon) AND isfinite(v.lat)] AS ring
    FROM (SELECT shape_no, id, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS raw FROM shapes)
), edges AS (
    SELECT shape_no, id, ring_no, unnest(ring) AS a, unnest(list_append(ring[2:], ring[1])) AS b FROM outlines
), enclosing AS (
    SELECT record_id, shape_no, edges.id, ring_no
    FROM listings JOIN edges
      ON location.latitude >= least(a.lat, b.lat) AND location.latitude < greatest(a.lat, b.lat)
    WHERE location.longitude < a.lon + (location.latitude - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT record_id, id AS boundary_id FROM enclosing GROUP BY record_id, id, shape_no HAVING max(ring_no) = 1
