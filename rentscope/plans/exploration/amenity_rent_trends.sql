WITH categories AS (SELECT DISTINCT category FROM {{category_weights}}),
scored AS (
    SELECT price, scores.* EXCLUDE (id, walk_score, stored_rows)
    FROM {{flat_listings}} JOIN {{first_scores}} AS scores USING (id)
    WHERE bedrooms < 50 AND bathrooms < 18 AND price < 1000000
), pairs AS (UNPIVOT scored ON COLUMNS(* EXCLUDE (price)) INTO NAME category VALUE score)
SELECT category, count(score) AS pair_count,
       if(min(score) < max(score), regr_slope(price, score), NULL) AS slope,
       if(min(score) < max(score), regr_intercept(price, score), NULL) AS intercept,
       if(min(score) < max(score) AND min(price) < max(price), corr(price, score), NULL) AS correlation
FROM categories LEFT JOIN pairs USING (category)
GROUP BY ALL
