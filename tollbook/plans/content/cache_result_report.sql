SELECT
    log_day,
    coalesce(nullif(regexp_extract(response_code, '^([^/]*)/', 1), ''), 'unknown') AS cache_result,
    count(*) AS requests,
    sum(bytes)::BIGINT AS bytes_count,
    count(*) / sum(count(*)) OVER (PARTITION BY log_day) AS request_share,
    sum(bytes) / nullif(sum(sum(bytes)) OVER (PARTITION BY log_day), 0) AS byte_share
FROM {{dated_entries}}
GROUP BY log_day, cache_result
