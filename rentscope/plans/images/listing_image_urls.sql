WITH images AS (
    SELECT record_id, id, generate_subscripts(property_images.images, 1) - 1 AS place,
           unnest(property_images.images) AS image
    FROM listings
)
SELECT record_id, place::INTEGER AS image_no, id, image.src_url,
       split_part(image.src_url, '/', -1) AS file_name, image.caption
FROM images
WHERE image.src_url IS NOT NULL
