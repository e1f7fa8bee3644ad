SELECT date_trunc('minute', fetched_at) AS minute_start, kind, count(*) AS request_count,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed_count,
       coalesce(sum(request_bytes), 0)::BIGINT AS request_bytes
FROM (SELECT DISTINCT * FROM crawl_responses)
GROUP BY ALL
