SELECT coalesce(sum(bytes), 0)::BIGINT AS bytes_count FROM {{line_records}}
