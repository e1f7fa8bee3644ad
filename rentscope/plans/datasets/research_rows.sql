-- The research dataset before its random split.
SELECT id, bedrooms, bathrooms, price, longitude, latitude, commercial, development, students, listing_text,
       scores.* EXCLUDE (id, stored_rows)
FROM {{first_listings}} JOIN {{first_scores}} AS scores USING (id)
