WITH rates AS (
    SELECT
        client_ip, epoch_second, count(*) OVER (PARTITION BY client_ip, epoch_second) AS in_second,
        count(*) OVER (
            PARTITION BY client_ip ORDER BY epoch_second RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
        ) AS in_minute
    FROM {{dated_entries}}
)
SELECT
    client_ip, count(*) AS requests, max(in_second) AS eps_max, max(in_minute) AS peak_minute_requests,
    first(epoch_second ORDER BY in_minute DESC, epoch_second) AS peak_minute_start
FROM rates GROUP BY client_ip
