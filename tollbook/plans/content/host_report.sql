WITH entries AS (
    SELECT *, contains(response_code, 'HIT') AS hit, count(*) OVER (PARTITION BY host, client_ip) AS n
    FROM {{entry_records}} WHERE host IS NOT NULL
)
SELECT
    host, count(*) AS requests, count(DISTINCT client_ip) AS client_count, sum(bytes)::BIGINT AS bytes_count,
    count(*) FILTER (hit) / count(*) AS hit_share, coalesce(sum(bytes) FILTER (hit), 0)::BIGINT AS hit_bytes,
    first(client_ip ORDER BY n DESC, client_ip) AS mfip_value, max(n) AS mfip_count
FROM entries GROUP BY host
