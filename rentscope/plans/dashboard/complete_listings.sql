-- The extract's rows without a null, with the ends of the rent slider and whether each row lies between them.
SELECT *, price / 12 AS monthly_price,
       trunc(min(price / 12) OVER ())::BIGINT AS low, trunc(max(price / 12) OVER ())::BIGINT AS high,
       monthly_price BETWEEN low AND high AS in_range
FROM {{dashboard_extract}}
WHERE COLUMNS(*) IS NOT NULL
