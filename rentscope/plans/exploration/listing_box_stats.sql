WITH sizes AS (
    SELECT column_name, x
    FROM {{numeric_values}}
    WHERE column_name IN ('price', 'bedrooms', 'bathrooms') AND x IS NOT NULL
), boxes AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
    FROM sizes
    GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS inside
    FROM sizes JOIN boxes USING (column_name)
)
SELECT column_name, q25, q50, q75, count(*) AS row_count, min(x) AS min_value, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, max(x) AS max_value, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY ALL
