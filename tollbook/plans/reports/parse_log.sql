SELECT * EXCLUDE (proxy, received_at, line, reason) FROM {{classified_lines}} WHERE reason IS NULL
