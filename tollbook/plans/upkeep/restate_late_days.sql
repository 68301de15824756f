WITH marked AS (
    SELECT *, epoch_us(received_at) >= epoch_us(log_day::TIMESTAMP + INTERVAL 25 HOUR) AS late
    FROM {{dated_lines}}
), seconds AS (
    SELECT
        log_day, epoch_second, count(*) AS n, sum(bytes) AS size,
        count(*) FILTER (NOT late) AS timely_n, coalesce(sum(bytes) FILTER (NOT late), 0) AS timely_size
    FROM marked GROUP BY ALL
)
SELECT
    log_day,
    sum(timely_n)::BIGINT AS first_requests, sum(timely_size)::BIGINT AS first_bytes,
    max(timely_n) AS first_eps_max,
    sum(n)::BIGINT AS final_requests, sum(size)::BIGINT AS final_bytes, max(n) AS final_eps_max,
    sum(n) > sum(timely_n) AS restated
FROM seconds GROUP BY log_day
