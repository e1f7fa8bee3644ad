WITH edited AS (
    SELECT *, true AS found FROM {{apply_listing_edits}}
), never_deleted AS (
    SELECT id, outcode, display_address, location.latitude, location.longitude, summary, feature_list
    FROM listings
    WHERE id NOT IN (SELECT id FROM listing_edits WHERE op = 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
)
SELECT id, found IS NOT NULL AS found, bedrooms, bathrooms, amount, frequency,
       outcode, display_address, latitude, longitude, summary, feature_list
FROM (SELECT DISTINCT id FROM listing_edits) LEFT JOIN edited USING (id) LEFT JOIN never_deleted USING (id)
