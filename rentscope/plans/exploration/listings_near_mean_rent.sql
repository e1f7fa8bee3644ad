-- Flat listings within three standard deviations of the mean rent.
SELECT *, (price - avg(price) OVER ()) / nullif(stddev_pop(price) OVER (), 0) AS price_zscore
FROM {{flat_listings}}
QUALIFY abs(price_zscore) <= 3
