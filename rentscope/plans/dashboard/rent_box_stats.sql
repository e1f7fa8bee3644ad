WITH rents AS (
    SELECT unnest(['bedrooms', 'bathrooms']) AS grouped_by, unnest([bedrooms, bathrooms]) AS rooms,
           monthly_price AS rent
    FROM {{listings_in_rent_range}}
), boxes AS (
    SELECT grouped_by, rooms,
           quantile_cont(rent, 0.25) AS q25, quantile_cont(rent, 0.5) AS q50, quantile_cont(rent, 0.75) AS q75
    FROM rents
    GROUP BY ALL
), fenced AS (
    SELECT *, rent BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM rents JOIN boxes USING (grouped_by, rooms)
)
SELECT grouped_by, rooms, count(*) AS listing_count, min(rent) AS min_rent, min(rent) FILTER (inside) AS whisker_low,
       q25, q50, q75, max(rent) FILTER (inside) AS whisker_high, max(rent) AS max_rent,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY ALL
