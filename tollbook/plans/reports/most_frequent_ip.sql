SELECT * FROM {{ip_counts}} ORDER BY requests DESC, client_ip LIMIT 1
