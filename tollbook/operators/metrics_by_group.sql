-- The four metrics for each value of grp in `grouped`.
WITH clients AS (
    SELECT grp, client_ip, count(*) AS n, sum(bytes) AS bytes FROM grouped GROUP BY ALL
), seconds AS (
    SELECT grp, epoch_second, count(*) AS n FROM grouped GROUP BY ALL
)
SELECT c.* EXCLUDE (bytes_count), eps_max, eps_mean, eps_min, bytes_count
FROM (
    SELECT
        grp, sum(n)::BIGINT AS requests, count(*) AS client_count,
        first(client_ip ORDER BY n DESC, client_ip) AS mfip_value, max(n) AS mfip_count,
        first(client_ip ORDER BY n, client_ip) AS lfip_value, min(n) AS lfip_count,
        sum(bytes)::BIGINT AS bytes_count
    FROM clients GROUP BY grp
) c
JOIN (
    SELECT grp, max(n) AS eps_max, avg(n) AS eps_mean, min(n) AS eps_min FROM seconds GROUP BY grp
) s ON c.grp IS NOT DISTINCT FROM s.grp
