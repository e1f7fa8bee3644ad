-- Flat listings without the top percent of rents and rooms.
SELECT *
FROM {{flat_listings}}
QUALIFY price <= quantile_cont(price, 0.99) OVER ()
    AND bedrooms <= quantile_cont(bedrooms, 0.99) OVER ()
    AND bathrooms <= quantile_cont(bathrooms, 0.99) OVER ()
