WITH weekly AS (
    SELECT date_trunc('week', log_day)::DATE AS week_start, host, sum(bytes)::BIGINT AS bytes
    FROM {{dated_entries}} WHERE host IS NOT NULL GROUP BY ALL
), previous AS (
    SELECT week_start + 7 AS week_start, host, bytes FROM weekly
), compared AS (
    SELECT
        week_start, host, coalesce(weekly.bytes, 0) AS bytes_count, coalesce(previous.bytes, 0) AS previous_bytes,
        bytes_count - previous_bytes AS bytes_change
    FROM weekly FULL JOIN previous USING (week_start, host)
)
SELECT
    *,
    row_number() OVER (PARTITION BY week_start ORDER BY abs(bytes_change) DESC, host)::INTEGER AS place,
    sum(bytes_change) OVER (PARTITION BY week_start)::BIGINT AS all_hosts_change
FROM compared
WHERE week_start IN (SELECT week_start FROM weekly INTERSECT SELECT week_start FROM previous)
QUALIFY place <= 10
