SELECT count(*) AS listing_count,
       avg(monthly_price) AS avg_monthly_price, avg(bedrooms) AS avg_bedrooms, avg(bathrooms) AS avg_bathrooms
FROM {{listings_in_rent_range}}
