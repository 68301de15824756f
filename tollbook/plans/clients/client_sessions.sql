WITH paused AS (
    SELECT *, epoch_second - lag(epoch_second) OVER (PARTITION BY client_ip ORDER BY epoch_second) AS pause
    FROM {{dated_entries}}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY client_ip ORDER BY epoch_second) AS session_no
    FROM paused
)
SELECT
    client_ip, min(epoch_second) AS start_second, max(epoch_second) AS end_second, count(*) AS requests,
    sum(bytes)::BIGINT AS bytes_count, count(DISTINCT host) AS host_count
FROM numbered GROUP BY client_ip, session_no
