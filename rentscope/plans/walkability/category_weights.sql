SELECT category, weights::DOUBLE[] AS weights, simple_weight
FROM (
    VALUES ('grocery', [3], 3),
           ('restaurants', [0.75, 0.45, 0.25, 0.25, 0.225, 0.225, 0.225, 0.225, 0.2, 0.2], 3),
           ('shopping', [0.5, 0.45, 0.4, 0.35, 0.3], 2),
           ('coffee', [1.25, 0.75], 2),
           ('banks', [1], 1), ('parks', [1], 1), ('schools', [1], 1), ('books', [1], 1), ('entertainment', [1], 1)
) AS categories (category, weights, simple_weight)
