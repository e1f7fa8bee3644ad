-- The training table before its random split.
WITH extracted AS {{dashboard_extract}},
ranked AS (SELECT price, row_number() OVER (ORDER BY price) - 1 AS place, count(*) OVER () - 1 AS last FROM extracted),
edges AS (
    SELECT DISTINCT lower.price + (upper.price - lower.price) * (decile * lower.last % 10) / 10 AS edge
    FROM range(11) AS deciles (decile)
    JOIN ranked AS lower ON lower.place = decile * lower.last // 10
    JOIN ranked AS upper ON upper.place = (decile * upper.last + 9) // 10
)
SELECT record_id, bedrooms, bathrooms, price, longitude, latitude, walk_score,
       greatest((SELECT count(*) FROM edges WHERE edge < price) - 1, 0)::INTEGER AS price_bin
FROM extracted
