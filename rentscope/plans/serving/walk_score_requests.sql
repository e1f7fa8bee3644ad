WITH accepted AS MATERIALIZED (
    SELECT DISTINCT request_id, body
    FROM api_requests JOIN {{validate_requests}} USING (request_id, endpoint)
    WHERE is_valid AND endpoint = 'walk_score'
), points AS (
    SELECT request_id, (body ->> '$.longitude')::DOUBLE AS longitude, (body ->> '$.latitude')::DOUBLE AS latitude
    FROM accepted
)
SELECT * FROM {{scored_points}}
