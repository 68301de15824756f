WITH counts AS (
    SELECT log_day, client_ip, count(*) AS requests FROM {{dated_entries}} GROUP BY ALL
)
SELECT
    c.log_day,
    (row_number() OVER (PARTITION BY c.log_day ORDER BY c.requests DESC, c.client_ip))::INTEGER AS place,
    c.client_ip, c.requests, c.requests / sum(c.requests) OVER (PARTITION BY c.log_day) AS share,
    coalesce(p.requests, 0) AS previous_requests
FROM counts c LEFT JOIN counts p ON p.client_ip = c.client_ip AND p.log_day = c.log_day - 1
QUALIFY place <= 10
