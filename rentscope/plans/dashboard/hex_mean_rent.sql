-- Each listing goes to the nearest of the nine centres around it.
WITH planar AS (
    SELECT record_id, monthly_price,
           6371000 * cos(radians(52.2323)) * radians(longitude) AS x, 6371000 * radians(latitude) AS y
    FROM {{listings_in_rent_range}}
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
), placed AS (
    SELECT *, round(y / 300)::BIGINT + dr AS hex_r, round(x / (200 * sqrt(3)) - hex_r / 2)::BIGINT + dq AS hex_q,
           200 * sqrt(3) * (hex_q + hex_r / 2) AS centre_x, 300 * hex_r AS centre_y
    FROM planar, range(-1, 2) AS across (dq), range(-1, 2) AS up (dr)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY pow(x - centre_x, 2) + pow(y - centre_y, 2)) = 1
)
SELECT hex_q, hex_r, count(*) AS listing_count, avg(monthly_price) AS mean_monthly_price FROM placed GROUP BY ALL
