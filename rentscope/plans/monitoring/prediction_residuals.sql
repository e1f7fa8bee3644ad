SELECT run_at, row_no, target, prediction, target - prediction AS residual,
       sqrt(avg(pow(target - prediction, 2)) OVER (PARTITION BY run_at)) AS run_rmse
FROM rent_predictions
WHERE side = 'reference' AND isfinite(COLUMNS(* EXCLUDE (run_at, side, row_no)))
