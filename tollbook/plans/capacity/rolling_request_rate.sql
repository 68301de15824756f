SELECT
    epoch_second, requests,
    (sum(requests) OVER last_minute)::BIGINT AS requests_1m,
    (sum(requests) OVER last_five)::BIGINT AS requests_5m,
    (sum(size) OVER last_five)::BIGINT AS bytes_5m
FROM (SELECT epoch_second, count(*) AS requests, sum(bytes) AS size FROM {{dated_entries}} GROUP BY ALL)
WINDOW
    last_minute AS (ORDER BY epoch_second RANGE 59 PRECEDING),
    last_five AS (ORDER BY epoch_second RANGE 299 PRECEDING)
