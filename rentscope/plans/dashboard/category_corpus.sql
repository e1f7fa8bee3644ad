WITH corpora AS (
    SELECT price_category, count(*) AS text_count, string_agg(listing_text, ' ' ORDER BY record_id) AS corpus
    FROM {{cleaned_listings}}
    WHERE listing_text IS NOT NULL
    GROUP BY ALL
)
SELECT price_category, text_count, length(corpus) AS char_count,
       len(regexp_extract_all(corpus, '[^\s\v\x{85}\pZ]+')) AS word_count
FROM corpora
