SELECT
    *, row_number() OVER ranking AS place, (sum(bytes_count) OVER ranking)::BIGINT AS running_bytes,
    sum(bytes_count) OVER ranking / nullif(sum(bytes_count) OVER (), 0) AS running_share
FROM (
    SELECT client_ip, count(*) AS requests, sum(bytes)::BIGINT AS bytes_count FROM {{entry_records}} GROUP BY ALL
)
WINDOW ranking AS (ORDER BY bytes_count DESC, client_ip)
