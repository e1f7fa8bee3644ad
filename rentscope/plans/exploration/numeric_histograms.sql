WITH numbers AS (SELECT * FROM {{numeric_values}} WHERE x IS NOT NULL),
staged AS (
    SELECT 'raw' AS stage, 20 AS bins, column_name, x FROM numbers
    UNION ALL SELECT 'trimmed', 50, column_name, x FROM numbers WHERE is_kept
), axis AS (
    SELECT stage, column_name, bins, unnest(range(bins))::INTEGER AS bin_no,
           min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM staged
    GROUP BY stage, column_name, bins
)
SELECT stage, column_name, bin_no,
       lo + (hi - lo) * bin_no / bins AS bin_low, lo + (hi - lo) * (bin_no + 1) / bins AS bin_high,
       count(*) FILTER (least(floor((x - lo) * bins / (hi - lo)), bins - 1) = bin_no) AS row_count
FROM axis JOIN staged USING (stage, column_name, bins)
GROUP BY ALL
