SELECT x_name AS column_a, y_name AS column_b, pair_count, correlation FROM {{column_pairs}}
