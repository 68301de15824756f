WITH lags AS (
    SELECT
        proxy, epoch_second, floor(epoch_us(received_at) / 1000000)::BIGINT - epoch_second AS delay,
        max(epoch_second) OVER (
            PARTITION BY proxy ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM {{dated_lines}}
)
SELECT
    proxy, count(*) AS requests, min(delay) AS lag_min,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS lag_p50,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS lag_p99,
    max(delay) AS lag_max, count(*) FILTER (newest_before > epoch_second + 60) AS overtaken
FROM lags GROUP BY proxy
