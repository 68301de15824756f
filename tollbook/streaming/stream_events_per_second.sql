SELECT epoch_second, count(*) AS requests, sum(bytes)::BIGINT AS bytes_count FROM {{dated_lines}} GROUP BY ALL
