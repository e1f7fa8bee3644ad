-- The first stored scores of each id, untruncated.
SELECT id, scores.*, count(*) OVER (PARTITION BY id) AS stored_rows
FROM walk_scores
QUALIFY row_number() OVER (PARTITION BY id ORDER BY score_id) = 1
