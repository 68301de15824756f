WITH hours AS (
    SELECT
        host, epoch_second // 3600 * 3600 AS hour_start, count(*) AS requests,
        count(*) FILTER (status BETWEEN 500 AND 599) AS errors,
        count(DISTINCT client_ip) FILTER (status BETWEEN 500 AND 599) AS affected_clients
    FROM {{dated_entries}} WHERE host IS NOT NULL GROUP BY ALL
)
SELECT *, (
    SELECT sum(o.errors) / sum(o.requests) FROM hours o WHERE o.host = h.host AND o.hour_start <> h.hour_start
) AS usual_error_share
FROM hours h WHERE errors >= 5 AND 2 * errors >= requests
