SELECT
    requests, count(*) AS client_count, min(client_ip) AS smallest_client_ip,
    (sum(count(*)) OVER (ORDER BY requests))::BIGINT AS clients_up_to
FROM {{ip_counts}} GROUP BY requests
