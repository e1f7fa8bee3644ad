-- Every listing document as a flat row. The connection's time zone must be UTC.
WITH priced AS (
    SELECT * EXCLUDE (price),
           CASE price.frequency
               WHEN 'monthly' THEN price.amount * 12
               WHEN 'weekly' THEN price.amount / 7 * 365
               WHEN 'daily' THEN price.amount * 365
               WHEN 'quarterly' THEN price.amount * 4
               ELSE price.amount
           END AS yearly
    FROM listings
)
SELECT record_id, id, outcode, bedrooms, bathrooms, location.longitude, location.latitude,
       yearly AS price,
       yearly / 12 AS monthly_price,
       CASE WHEN yearly < 8000 THEN 'Cheap' WHEN yearly < 20000 THEN 'Average' ELSE 'Expensive' END AS price_category,
       (commercial IS TRUE)::INTEGER AS commercial,
       (development IS TRUE)::INTEGER AS development,
       (students IS TRUE)::INTEGER AS students,
       summary, feature_list,
       coalesce(list_aggregate(feature_list, 'string_agg', ', '), '') || ' , ' || summary AS listing_text,
       listing_update.update_reason,
       try_cast(first_visible_date AS TIMESTAMPTZ) AS first_visible,
       try_cast(listing_update.update_date AS TIMESTAMPTZ) AS updated_at,
       extraction_timestamp
FROM priced
