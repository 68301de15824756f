WITH counts AS (
    SELECT host, log_day, destination_ip[8:] AS address, count(*) AS n
    FROM {{dated_entries}} WHERE host IS NOT NULL AND destination_ip LIKE 'DIRECT/_%' GROUP BY ALL
), days AS (
    SELECT host, log_day, first(address ORDER BY n DESC, address) AS server_address FROM counts GROUP BY ALL
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY host ORDER BY log_day)
        - row_number() OVER (PARTITION BY host, server_address ORDER BY log_day) AS period_no
    FROM days
)
SELECT
    host, min(log_day) AS valid_from, lead(min(log_day)) OVER (PARTITION BY host ORDER BY min(log_day)) AS valid_to,
    server_address, count(*) AS days_seen
FROM numbered GROUP BY host, server_address, period_no
