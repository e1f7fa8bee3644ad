WITH texts AS (
    SELECT unnest(['update_reason', 'bedrooms']) AS column_name,
           unnest([update_reason, bedrooms::VARCHAR]) AS value_text
    FROM {{listings_near_mean_rent}}
)
SELECT column_name, value_text, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text))::INTEGER AS nth
FROM texts
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text
