WITH gaps AS (
    SELECT client_ip, host,
        epoch_second - lag(epoch_second) OVER (PARTITION BY client_ip, host ORDER BY epoch_second) AS gap
    FROM {{dated_entries}} WHERE host IS NOT NULL QUALIFY gap > 0
), medians AS (
    SELECT client_ip, host, count(*) AS gap_count, list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap
    FROM gaps GROUP BY ALL
)
SELECT client_ip, host, gap_count, median_gap,
    count(*) FILTER (10 * abs(gap - median_gap) <= median_gap) AS steady_gaps
FROM gaps JOIN medians USING (client_ip, host)
GROUP BY ALL HAVING gap_count >= 10 AND median_gap >= 10 AND 5 * steady_gaps >= 4 * gap_count
