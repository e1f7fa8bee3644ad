WITH recent AS (
    SELECT *
    FROM {{flat_listings}}
    WHERE extraction_timestamp > epoch(TIMESTAMP '2024-06-30 12:00:00')
    QUALIFY price <= quantile_cont(price, 0.99) OVER ()
        AND bedrooms <= quantile_cont(bedrooms, 0.99) OVER ()
        AND bathrooms <= quantile_cont(bathrooms, 0.99) OVER ()
), fresh AS (
    SELECT id, trunc(scores.walk_score)::INTEGER AS walk_score
    FROM walk_scores
    WHERE processing_timestamp > epoch(TIMESTAMP '2024-06-30 12:00:00')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY score_id) = 1
)
SELECT record_id, bedrooms, bathrooms, price, longitude, latitude, walk_score
FROM recent LEFT JOIN fresh USING (id)
