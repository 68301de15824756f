WITH beats AS (
    SELECT DISTINCT proxy, floor(epoch(received_at))::BIGINT AS heard FROM log_lines WHERE proxy IS NOT NULL
), gaps AS (
    SELECT *, lead(heard) OVER (PARTITION BY proxy ORDER BY heard) AS resumed, max(heard) OVER () AS clock FROM beats
)
SELECT
    proxy,
    heard AS last_heard_second,
    heard + 600 AS raised_second,
    resumed AS cleared_second,
    resumed - heard AS silent_seconds,
    CASE WHEN resumed IS NULL THEN 'open' ELSE 'cleared' END AS status
FROM gaps
WHERE heard + 600 < clock - 60 AND coalesce(resumed - heard > 600, true)
