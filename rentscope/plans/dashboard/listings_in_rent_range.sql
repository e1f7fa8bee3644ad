-- Cleaned listings within the rent slider's starting position.
SELECT *
FROM {{cleaned_listings}}
QUALIFY monthly_price BETWEEN trunc(min(monthly_price) OVER ()) AND trunc(max(monthly_price) OVER ())
