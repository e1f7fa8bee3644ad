-- The first stored row of each id, flattened.
SELECT * FROM {{flat_listings}} QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id) = 1
