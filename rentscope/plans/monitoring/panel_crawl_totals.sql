SELECT sum(item_scraped_count)::BIGINT AS properties_to_date, sum(log_count_error)::BIGINT AS total_errors,
       100 * properties_to_date / nullif(properties_to_date + total_errors, 0) AS success_percentage
FROM crawl_runs
