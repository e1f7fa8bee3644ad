-- One row per listing and numeric column, marking the listings that the trimmed histograms keep.
SELECT unnest(['bedrooms', 'bathrooms', 'longitude', 'latitude', 'price']) AS column_name,
       unnest([bedrooms, bathrooms, longitude, latitude, price]) AS x,
       bedrooms < 50 AND bathrooms < 18 AND price < 200000 AS is_kept
FROM {{flat_listings}}
