WITH marked AS (
    SELECT client_ip, ts, epoch_second, coalesce(status IN (401, 403, 407), false) AS refused
    FROM {{dated_entries}}
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY client_ip ORDER BY ts, refused DESC) AS place FROM marked
), numbered AS (
    SELECT *,
        count(*) FILTER (NOT refused) OVER timeline AS accepted_before,
        lead(epoch_second) OVER timeline AS next_second
    FROM placed WINDOW timeline AS (PARTITION BY client_ip ORDER BY place)
)
SELECT
    client_ip, row_number() OVER (PARTITION BY client_ip ORDER BY accepted_before) AS run_no,
    min(epoch_second) AS start_second, max(epoch_second) AS end_second, count(*) AS attempts,
    coalesce(last(next_second ORDER BY place) - max(epoch_second) <= 60, false) AS got_through
FROM numbered WHERE refused GROUP BY client_ip, accepted_before HAVING count(*) >= 5
