SELECT (first_visible AT TIME ZONE 'UTC')::DATE AS visible_day, coalesce(outcode, 'unknown') AS outcode,
       count(*) AS listing_count, avg(price) AS mean_price
FROM {{first_listings}}
WHERE update_reason = 'new' AND first_visible IS NOT NULL
GROUP BY ALL
