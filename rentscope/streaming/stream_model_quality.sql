SELECT *, coalesce(side = 'current' AND r2 < 0.805, false) AS needs_retraining FROM {{regression_quality}}
