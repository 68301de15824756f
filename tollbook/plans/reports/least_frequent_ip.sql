SELECT * FROM {{ip_counts}} ORDER BY requests, client_ip LIMIT 1
