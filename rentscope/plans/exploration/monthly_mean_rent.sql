WITH dated AS (
    SELECT date_trunc('month', updated_at AT TIME ZONE 'UTC') AS start, price
    FROM {{listings_near_mean_rent}}
), calendar AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM dated)
SELECT last_day(start) AS month_end, avg(price) AS mean_price
FROM calendar LEFT JOIN dated USING (start)
GROUP BY ALL
