SELECT record_id, boundary_id, borough_name
FROM listings
LEFT JOIN (SELECT record_id, min(boundary_id) AS boundary_id FROM {{borough_members}} GROUP BY ALL) USING (record_id)
LEFT JOIN {{borough_names}} USING (boundary_id)
