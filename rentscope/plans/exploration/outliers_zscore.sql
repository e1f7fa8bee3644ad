SELECT record_id, price, price_zscore FROM {{listings_near_mean_rent}}
