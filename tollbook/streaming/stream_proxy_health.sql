SELECT
    coalesce(proxy, '-') AS proxy,
    floor(epoch(received_at) / 3600)::BIGINT * 3600 AS hour_start,
    count(*) AS line_count,
    count(reason) AS rejected_lines,
    count(*) FILTER (reason IS NULL AND floor(epoch(received_at)) - ts > 60) AS late_lines,
    count(*) FILTER (reason IS NULL AND floor(epoch(received_at)) - ts < -60) AS early_lines,
    count(*) FILTER (reason IS NULL AND regexp_matches(response_code, '(^|/)5[0-9]{2}$')) AS server_errors
FROM {{classified_lines}}
GROUP BY 1, 2
