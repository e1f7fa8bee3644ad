SELECT *, (row_number() OVER (PARTITION BY price_category ORDER BY word_count DESC, word))::INTEGER AS nth
FROM {{word_counts}}
QUALIFY nth <= 200
