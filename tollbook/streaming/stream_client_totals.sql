SELECT
    client_ip, count(*) AS requests, sum(bytes)::BIGINT AS bytes_count, max(epoch_second) AS last_second,
    first(url ORDER BY ts DESC, url) AS last_url
FROM {{line_records}} GROUP BY client_ip
