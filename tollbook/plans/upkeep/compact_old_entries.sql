SELECT
    tier, log_day, CASE tier WHEN 'raw' THEN count(*) ELSE count(DISTINCT client_ip) END AS stored_rows,
    count(*) AS requests, sum(bytes)::BIGINT AS bytes_count
FROM (
    SELECT *, CASE WHEN log_day < DATE '2024-02-26' THEN 'summary' ELSE 'raw' END AS tier
    FROM {{entry_records}}
)
GROUP BY tier, log_day
