SELECT id AS boundary_id, min(name) AS borough_name FROM boundaries WHERE admin_level = 8 GROUP BY id
