SELECT boundary_id, borough_name,
       count(price) AS property_count, avg(price) AS avg_price, avg(walk_score) AS mean_walk_score
FROM {{borough_names}}
LEFT JOIN {{borough_members}} USING (boundary_id)
LEFT JOIN {{dashboard_extract}} USING (record_id)
GROUP BY ALL
