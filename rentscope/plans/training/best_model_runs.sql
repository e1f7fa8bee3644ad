SELECT model_type, count(*) OVER (PARTITION BY model_type) AS run_count, run_id, rmse, model_version,
       list_filter(params, lambda param: param.name = 'features')[1].setting AS features,
       row_number() OVER (ORDER BY rmse, run_id) = 1 AS is_overall_best
FROM model_runs
WHERE status = 'FINISHED' AND NOT isnan(rmse)
QUALIFY row_number() OVER (PARTITION BY model_type ORDER BY rmse, run_id) = 1
