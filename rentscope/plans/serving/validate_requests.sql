WITH parsed AS (
    SELECT DISTINCT request_id, endpoint, if(json_valid(body), body, NULL)::JSON AS sent FROM api_requests
), listed AS (
    SELECT *, CASE WHEN endpoint = 'batch_predict' AND json_type(sent) = 'ARRAY' THEN json_extract(sent, '$[*]')
                   WHEN endpoint IN ('predict', 'walk_score', 'category') THEN [sent] END AS records
    FROM parsed
), fields AS (
    SELECT request_id, field, json_extract_string(record, '$.' || field) AS content
    FROM listed, unnest(records) AS entries (record), unnest(
        CASE endpoint WHEN 'category' THEN ['category'] WHEN 'walk_score' THEN ['longitude', 'latitude']
                      ELSE ['bedrooms', 'bathrooms', 'longitude', 'latitude', 'walk_score'] END
    ) AS required (field)
), faulty AS (
    SELECT request_id
    FROM fields
    WHERE if(
        field = 'category',
        content IN ('Cheap', 'Average', 'Expensive'),
        regexp_full_match(content, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(content AS DOUBLE))
    ) IS NOT TRUE
)
SELECT request_id, endpoint, records IS NOT NULL AND request_id NOT IN (FROM faulty) AS is_valid,
       if(records IS NOT NULL AND request_id NOT IN (FROM faulty), len(records), 0)::INTEGER AS record_count
FROM listed
