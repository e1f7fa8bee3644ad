SELECT id, 'https://lettings.example/properties/' || id AS url,
       count(*) AS hit_count, min(response_id) AS first_response_id
FROM {{parse_search_hits}} ANTI JOIN listings USING (id)
GROUP BY id
