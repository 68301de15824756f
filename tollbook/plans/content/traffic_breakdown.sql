SELECT
    http_method, status_class, media_type, count(*) AS requests, count(DISTINCT client_ip) AS client_count,
    sum(bytes)::BIGINT AS bytes_count
FROM (
    SELECT
        coalesce(upper(http_method), 'unknown') AS http_method,
        coalesce((status // 100)::VARCHAR || 'xx', 'unknown') AS status_class, media_type, client_ip, bytes
    FROM {{entry_records}}
)
GROUP BY CUBE (http_method, status_class, media_type) HAVING count(*) > 0
