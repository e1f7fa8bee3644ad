SELECT crawl_id, coalesce(created_at, finish_time) AS recorded_at,
       item_scraped_count, log_count_error, downloader_request_count, mem_usage_max
FROM crawl_runs
WHERE recorded_at IS NOT NULL
ORDER BY recorded_at DESC, crawl_id DESC
LIMIT 50
