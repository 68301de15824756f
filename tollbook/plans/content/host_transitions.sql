WITH page_views AS (
    SELECT client_ip, lag(host) OVER timeline AS from_host, host AS to_host,
        epoch_second - lag(epoch_second) OVER timeline AS pause
    FROM {{dated_entries}} WHERE media_type = 'text/html' AND host IS NOT NULL
    WINDOW timeline AS (PARTITION BY client_ip ORDER BY ts, host)
)
SELECT
    from_host, to_host, count(*) AS moves, count(DISTINCT client_ip) AS client_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_host) AS share
FROM page_views WHERE from_host <> to_host AND pause <= 1800 GROUP BY from_host, to_host
