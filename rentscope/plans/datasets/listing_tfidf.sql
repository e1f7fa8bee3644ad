WITH documents AS (SELECT id, listing_text FROM {{first_listings}} WHERE listing_text IS NOT NULL),
occurrences AS (
    SELECT id, unnest(regexp_extract_all({{lower_case_text}}, '[\p{L}\p{N}_]{2,}')) AS term FROM documents
), counts AS (
    SELECT id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS doc_count
    FROM occurrences
    GROUP BY id, term
), weights AS (
    SELECT *, term_count * (1 + ln((1 + (SELECT count(*) FROM documents)) / (1 + doc_count))) AS weight FROM counts
)
SELECT id, term, term_count, doc_count, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS tfidf
FROM weights
