WITH fetches AS (
    SELECT url, response_size,
        epoch_second - lag(epoch_second) OVER (PARTITION BY url, response_size ORDER BY epoch_second) <= 3600
            AS avoidable
    FROM {{dated_entries}}
    WHERE upper(http_method) = 'GET' AND response_code = 'TCP_MISS/200' AND host IS NOT NULL
)
SELECT
    url, count(*) AS fetches, count(*) FILTER (avoidable) AS avoidable_fetches,
    (sum(response_size) FILTER (avoidable))::BIGINT AS avoidable_bytes
FROM fetches GROUP BY url HAVING avoidable_fetches > 0
