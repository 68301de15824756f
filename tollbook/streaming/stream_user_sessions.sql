WITH paused AS (
    SELECT *, epoch_second - lag(epoch_second) OVER (PARTITION BY user_name ORDER BY epoch_second) AS pause
    FROM {{dated_entries}} WHERE is_named
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_name ORDER BY epoch_second) AS session_no
    FROM paused
)
SELECT
    user_name, min(epoch_second) AS start_second, max(epoch_second) AS end_second, count(*) AS requests,
    sum(bytes)::BIGINT AS bytes_count
FROM numbered GROUP BY user_name, session_no
