WITH entries AS {{dated_entries}}, sign_ins AS (
    SELECT client_ip, epoch_second, min(user_name) AS user_name FROM entries WHERE is_named GROUP BY ALL
), charged AS (
    SELECT e.log_day, e.bytes, e.is_named, CASE
        WHEN e.is_named THEN e.user_name
        WHEN e.epoch_second - s.epoch_second <= 1800 THEN s.user_name
        ELSE '-'
    END AS payer
    FROM entries e ASOF LEFT JOIN sign_ins s ON e.client_ip = s.client_ip AND e.epoch_second >= s.epoch_second
)
SELECT
    payer AS user_name, log_day, count(*) AS requests,
    count(*) FILTER (NOT is_named AND payer <> '-') AS inferred_requests, sum(bytes)::BIGINT AS bytes_count
FROM charged GROUP BY payer, log_day
