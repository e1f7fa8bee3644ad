-- The largest gap and the area between the two sides' distribution functions, for runs that have both.
WITH finite AS (SELECT run_at, column_name, side, if(isfinite(x), x, NULL) AS x FROM {{monitored_values}}),
sizes AS (
    SELECT run_at, column_name, stddev_pop(x) FILTER (side = 'reference') AS deviation,
           count(x) FILTER (side = 'reference') AS reference_count, count(x) FILTER (side = 'current') AS current_count
    FROM finite
    GROUP BY ALL
    HAVING bool_or(side = 'reference') AND bool_or(side = 'current')
), steps AS (
    SELECT DISTINCT run_at, column_name, x,
           abs(count(*) FILTER (side = 'reference') OVER up_to / nullif(reference_count, 0)
               - count(*) FILTER (side = 'current') OVER up_to / nullif(current_count, 0)) AS gap
    FROM finite JOIN sizes USING (run_at, column_name)
    WHERE x IS NOT NULL
    WINDOW up_to AS (PARTITION BY run_at, column_name ORDER BY x)
), strips AS (SELECT *, lead(x) OVER (PARTITION BY run_at, column_name ORDER BY x) - x AS width FROM steps)
SELECT sizes.*, max(gap) AS max_gap, sum(gap * coalesce(width, 0)) AS area
FROM sizes LEFT JOIN strips USING (run_at, column_name)
GROUP BY ALL
