WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS size
    FROM (SELECT DISTINCT host, client_ip FROM {{entry_records}} WHERE host IS NOT NULL)
    QUALIFY size >= 5
)
SELECT
    a.host AS host_a, b.host AS host_b, a.size AS clients_a, b.size AS clients_b, count(*) AS shared_clients,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.client_ip = b.client_ip AND a.host < b.host
GROUP BY a.host, b.host, a.size, b.size HAVING similarity >= 0.5
