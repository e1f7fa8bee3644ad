WITH counts AS (
    SELECT count(id) AS id, count(bedrooms) AS bedrooms, count(bathrooms) AS bathrooms, count(summary) AS summary,
           count(feature_list) AS feature_list,
           count(location.latitude) AS "location.latitude", count(location.longitude) AS "location.longitude",
           count(price.amount) AS "price.amount", count(price.frequency) AS "price.frequency",
           count(listing_update.update_reason) AS "listing_update.update_reason",
           count(listing_update.update_date) AS "listing_update.update_date",
           count(first_visible_date) AS first_visible_date,
           count(commercial) AS commercial, count(development) AS development, count(students) AS students,
           count(property_images.images) AS "property_images.images",
           count(extraction_timestamp) AS extraction_timestamp
    FROM listings
)
SELECT field_name, (SELECT count(*) FROM listings) - filled_count AS null_count, filled_count
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME field_name VALUE filled_count)
