SELECT * REPLACE (trunc(walk_score)::INTEGER AS walk_score) FROM {{first_scores}}
