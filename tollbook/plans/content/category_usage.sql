WITH requested AS {{dated_entries}}
SELECT
    log_day, coalesce(category, 'uncategorized') AS category, count(*) AS requests,
    count(DISTINCT client_ip) AS client_count, sum(bytes)::BIGINT AS bytes_count
FROM requested LEFT JOIN {{host_rules}} USING (host) GROUP BY ALL
