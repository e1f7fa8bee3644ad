WITH points AS (SELECT price_category, price, longitude, latitude FROM {{cleaned_listings}})
SELECT price_category, count(*) AS listing_count, count(walk_score) AS scored_count,
       avg(price) AS mean_price, avg(walk_score) AS mean_walk_score
FROM {{scored_points}}
GROUP BY ALL
