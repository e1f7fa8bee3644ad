-- Each listing goes to the nearest of the nine centres around it.
WITH planar AS (
    SELECT record_id, monthly_price,
           6371000 * cos(radians(52.2323)) * radians(longitude) AS x, 6371000 * radians(latitude) AS y
    FROM {{complete_listings}}
    WHERE in_range
), placed AS (
    SELECT *, round(y / 1500)::BIGINT + dr AS hex_r, round(x / (1000 * sqrt(3)) - hex_r / 2)::BIGINT + dq AS hex_q,
           1000 * sqrt(3) * (hex_q + hex_r / 2) AS centre_x, 1500 * hex_r AS centre_y
    FROM planar, range(-1, 2) AS across (dq), range(-1, 2) AS up (dr)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY pow(x - centre_x, 2) + pow(y - centre_y, 2)) = 1
)
SELECT hex_q, hex_r,
       degrees(centre_x / (6371000 * cos(radians(52.2323)))) AS centre_lon, degrees(centre_y / 6371000) AS centre_lat,
       count(*) AS listing_count
FROM placed
GROUP BY ALL
