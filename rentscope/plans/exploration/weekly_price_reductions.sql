WITH dated AS (
    SELECT date_trunc('week', updated_at AT TIME ZONE 'UTC') AS start, price
    FROM {{listings_near_mean_rent}}
    WHERE update_reason = 'price_reduced'
), calendar AS (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 WEEK)) AS start FROM dated)
SELECT start::DATE + 6 AS week_end, count(price) AS reduction_count
FROM calendar LEFT JOIN dated USING (start)
GROUP BY ALL
