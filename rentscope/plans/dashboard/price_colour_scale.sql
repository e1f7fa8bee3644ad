SELECT record_id, longitude, latitude, monthly_price,
       trunc(monthly_price / nullif(max(monthly_price) OVER (), 0) * 255)::INTEGER AS colour_value
FROM {{cleaned_listings}}
