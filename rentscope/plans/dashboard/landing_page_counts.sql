WITH aged AS (
    SELECT *, CASE WHEN in_range AND update_reason = 'new'
                   THEN epoch_us(TIMESTAMP '2024-07-01') - epoch_us(first_visible) END / 86400e6 AS days_old
    FROM {{complete_listings}}
)
SELECT min(low) AS min_monthly, max(high) AS max_monthly,
       count(*) FILTER (in_range) AS total_properties,
       count(*) FILTER (days_old >= 0 AND days_old < 8) AS added_last_week,
       count(*) FILTER (days_old >= 0 AND days_old < 2) AS added_since_yesterday
FROM aged
