-- Each answered search once, with its hits; they are null if the body is unreadable.
WITH parsed AS (
    SELECT DISTINCT response_id, if(json_valid(body), body, NULL)::JSON -> '$.properties' AS found
    FROM crawl_responses
    WHERE kind = 'search' AND status = 200
)
SELECT response_id, if(json_type(found) = 'ARRAY', json_extract(found, '$[*]'), NULL) AS hits FROM parsed
