-- Every word's count per price category, without the default stop words.
WITH pieces AS (
    SELECT price_category, unnest(regexp_split_to_array({{lower_case_text}}, '[\s\v\x{85}\pZ]+')) AS word
    FROM {{cleaned_listings}}
)
SELECT price_category, word, count(*) AS word_count
FROM pieces
WHERE regexp_matches(word, '[\pL\pN]') AND word NOT IN ('the', 'and', 'a', 'of', 'to', 'in', 'one')
GROUP BY ALL
