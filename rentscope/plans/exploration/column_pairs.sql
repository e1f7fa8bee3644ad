-- The least-squares line and the correlation of every ordered pair of columns of the plausible listings.
WITH names AS (SELECT unnest(['bedrooms', 'bathrooms', 'longitude', 'latitude', 'walk_score', 'price']) AS name),
plausible AS (
    SELECT record_id, bedrooms::DOUBLE AS bedrooms, bathrooms::DOUBLE AS bathrooms,
           longitude, latitude, walk_score, price
    FROM {{flat_listings}} LEFT JOIN {{first_scores}} USING (id)
    WHERE bedrooms < 50 AND bathrooms < 18 AND price < 1000000
), cells AS (UNPIVOT plausible ON COLUMNS(* EXCLUDE (record_id)) INTO NAME name VALUE v),
pairs AS (SELECT x.name AS x_name, y.name AS y_name, x.v AS x, y.v AS y FROM cells x JOIN cells y USING (record_id))
SELECT x_name, y_name, count(x) AS pair_count,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (SELECT a.name AS x_name, b.name AS y_name FROM names a, names b) LEFT JOIN pairs USING (x_name, y_name)
GROUP BY ALL
