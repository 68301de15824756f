WITH uses AS (
    SELECT DISTINCT user_name, client_ip, epoch_second, count(*) OVER (PARTITION BY user_name, client_ip) AS n
    FROM {{dated_entries}} WHERE is_named AND client_ip <> '-'
)
SELECT
    a.user_name, a.client_ip AS ip_a, b.client_ip AS ip_b,
    min(abs(a.epoch_second - b.epoch_second)) AS closest_gap, a.n AS requests_a, b.n AS requests_b
FROM uses a JOIN uses b
    ON a.user_name = b.user_name AND a.client_ip < b.client_ip
    AND b.epoch_second BETWEEN a.epoch_second - 60 AND a.epoch_second + 60
GROUP BY ALL
