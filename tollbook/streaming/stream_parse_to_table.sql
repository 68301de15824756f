SELECT
    proxy, coalesce(reason, 'loaded') AS outcome, count(*) AS line_count,
    sum(CASE WHEN reason IS NULL THEN header_size + response_size END)::BIGINT AS bytes_count
FROM (SELECT DISTINCT ON (line_id) * FROM {{classified_lines}}) GROUP BY ALL
