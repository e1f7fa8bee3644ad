WITH errors AS (
    SELECT run_at, side, if(isfinite(prediction) AND isfinite(target), target, NULL) AS actual,
           prediction - actual AS error
    FROM rent_predictions
)
SELECT run_at, side, count(error) AS row_count,
       if(min(actual) < max(actual), 1 - sum(error * error) / (count(error) * var_pop(actual)), NULL) AS r2,
       sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
FROM errors
GROUP BY ALL
