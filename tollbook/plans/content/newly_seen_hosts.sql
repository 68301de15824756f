SELECT
    host, min(epoch_second) AS first_second, first(client_ip ORDER BY epoch_second, client_ip) AS first_client_ip,
    count(*) AS requests, count(DISTINCT client_ip) AS client_count
FROM {{dated_lines}} ANTI JOIN {{entry_records}} USING (host)
WHERE host IS NOT NULL GROUP BY host
