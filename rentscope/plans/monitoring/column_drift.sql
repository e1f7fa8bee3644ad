WITH gaps AS (
    SELECT *, max_gap * sqrt(reference_count * current_count / (reference_count + current_count)) AS statistic
    FROM {{distribution_gaps}}
)
SELECT run_at, column_name, reference_count, current_count, if(reference_count <= 1000, 'ks', 'wasserstein') AS method,
       CASE WHEN method = 'wasserstein' THEN area / greatest(deviation, 0.001)
            WHEN statistic < 0.01 THEN 1
            ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * pow(k * statistic, 2)) FOR k IN range(1, 1000)])
       END AS drift_score,
       coalesce(if(method = 'ks', drift_score < 0.05, drift_score >= 0.1), false) AS drifted
FROM gaps
