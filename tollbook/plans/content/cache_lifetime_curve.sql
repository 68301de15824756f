WITH uses AS (
    SELECT
        response_size AS size,
        lead(epoch_second) OVER (PARTITION BY url, response_size ORDER BY epoch_second) - epoch_second AS unused
    FROM {{dated_entries}}
    WHERE upper(http_method) = 'GET' AND status = 200 AND response_size > 0 AND host IS NOT NULL
)
SELECT
    lifetime_seconds,
    count(*) FILTER (unused <= lifetime_seconds) AS hits,
    hits / count(*) AS hit_share,
    coalesce(sum(size) FILTER (unused <= lifetime_seconds), 0)::BIGINT AS hit_bytes,
    hit_bytes / sum(size) AS byte_hit_share,
    sum(size::HUGEINT * least(coalesce(unused, lifetime_seconds), lifetime_seconds)) / 86400 AS byte_days
FROM (SELECT *, unnest([300, 900, 3600, 21600, 86400, 604800])::BIGINT AS lifetime_seconds FROM uses)
GROUP BY lifetime_seconds
