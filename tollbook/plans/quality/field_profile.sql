WITH names AS (
    SELECT unnest([
        'client_ip', 'response_code', 'http_method', 'url', 'user_name', 'destination_ip', 'response_type'
    ]) AS field_name
), counts AS (
    SELECT field_name, text, count(*) AS n
    FROM log_entries UNPIVOT INCLUDE NULLS (
        text FOR field_name IN (client_ip, response_code, http_method, url, user_name, destination_ip, response_type)
    )
    GROUP BY ALL
)
SELECT
    field_name,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (text = '-'), 0)::BIGINT AS dash_rows,
    count(*) FILTER (text <> '-') AS distinct_values,
    first(text ORDER BY n DESC, text) FILTER (text <> '-') AS most_value,
    max(n) FILTER (text <> '-') AS most_count,
    first(text ORDER BY n, text) FILTER (text <> '-') AS least_value,
    min(n) FILTER (text <> '-') AS least_count
FROM names LEFT JOIN counts USING (field_name) GROUP BY field_name
