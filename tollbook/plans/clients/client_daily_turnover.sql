WITH presence AS (
    SELECT DISTINCT log_day, client_ip FROM {{dated_entries}}
), marked AS (
    SELECT
        log_day,
        NOT EXISTS (FROM presence o WHERE o.client_ip = p.client_ip AND o.log_day < p.log_day) AS is_new,
        EXISTS (FROM presence o WHERE o.client_ip = p.client_ip AND o.log_day = p.log_day - 1) AS is_kept
    FROM presence p
), days AS (
    SELECT
        log_day, count(*) AS active_clients, count(*) FILTER (is_new) AS new_clients,
        count(*) FILTER (is_kept) AS kept_clients, count(*) FILTER (NOT is_new AND NOT is_kept) AS returned_clients
    FROM marked GROUP BY log_day
)
SELECT d.*, coalesce(p.active_clients, 0) - d.kept_clients AS lost_clients
FROM days d LEFT JOIN days p ON p.log_day = d.log_day - 1
