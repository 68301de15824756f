-- The number of seats held can first reach a day's peak only at midnight or when a session starts.
WITH sessions AS (
    SELECT * FROM {{client_sessions}}
), moments AS (
    SELECT start_second AS moment FROM sessions
    UNION SELECT epoch_second // 86400 * 86400 FROM {{dated_entries}}
), held AS (
    SELECT moment, count(client_ip) AS seats, count(*) FILTER (start_second = moment) AS taken
    FROM moments LEFT JOIN sessions ON moment BETWEEN start_second AND end_second + 1800
    GROUP BY moment
)
SELECT
    DATE '1970-01-01' + (moment // 86400)::INTEGER AS log_day,
    sum(taken)::BIGINT AS seats_taken,
    max(seats) AS peak_seats,
    first(moment ORDER BY seats DESC, moment) AS peak_second
FROM held
GROUP BY log_day
