WITH shown AS (SELECT * FROM {{complete_listings}} WHERE in_range),
binned AS (
    SELECT 'bedrooms' AS column_name, 1 AS width, bedrooms::BIGINT AS bin_low FROM shown
    UNION ALL SELECT 'bathrooms', 1, bathrooms FROM shown
    UNION ALL SELECT 'monthly_price', 100, floor(monthly_price / 100)::BIGINT * 100 FROM shown
), axis AS (
    SELECT column_name, unnest(generate_series(min(bin_low), max(bin_low), width)) AS bin_low
    FROM binned
    GROUP BY column_name, width
)
SELECT column_name, bin_low, count(width) AS listing_count
FROM axis LEFT JOIN binned USING (column_name, bin_low)
GROUP BY ALL
