-- The baseline dataset before its random split.
SELECT DISTINCT bedrooms, bathrooms, longitude, latitude, price
FROM {{flat_listings}}
WHERE bedrooms < 50 AND bathrooms < 18 AND price < 1000000 AND longitude IS NOT NULL AND latitude IS NOT NULL
