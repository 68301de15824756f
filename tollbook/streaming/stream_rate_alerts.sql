SELECT client_ip, window_start, count(*) AS requests, sum(bytes)::BIGINT AS bytes_count
FROM (
    SELECT client_ip, bytes, epoch_second // 10 * 10 - unnest(range(0, 60, 10)) AS window_start
    FROM (SELECT DISTINCT ON (line_id) * FROM {{dated_lines}})
)
GROUP BY ALL HAVING count(*) >= 60
