WITH entries AS {{entry_records}}, limits AS (
    SELECT media_type, list(response_size ORDER BY response_size)[(99 * count(*) + 99) // 100] AS size_p99
    FROM entries GROUP BY media_type
)
SELECT ts, client_ip, url, media_type, response_size, size_p99
FROM entries JOIN limits USING (media_type) WHERE response_size > size_p99
