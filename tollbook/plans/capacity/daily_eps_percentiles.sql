WITH days AS (
    SELECT log_day, list(n ORDER BY n) AS counts, count(*) AS seconds, sum(n) AS total
    FROM (SELECT log_day, epoch_second, count(*) AS n FROM {{dated_entries}} GROUP BY ALL)
    GROUP BY log_day
)
SELECT
    log_day, seconds AS occupied_seconds, 86400 - seconds AS idle_seconds,
    counts[(50 * seconds + 99) // 100] AS eps_p50,
    counts[(95 * seconds + 99) // 100] AS eps_p95,
    counts[(99 * seconds + 99) // 100] AS eps_p99,
    counts[seconds] AS eps_max, total / 86400 AS clock_mean
FROM days
