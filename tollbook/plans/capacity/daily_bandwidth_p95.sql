WITH used AS (
    SELECT log_day, epoch_second // 300 * 300 AS slot, sum(bytes) AS size FROM {{dated_entries}} GROUP BY ALL
), every_slot AS (
    SELECT log_day, epoch(log_day)::BIGINT + unnest(range(0, 86400, 300)) AS slot
    FROM (SELECT DISTINCT log_day FROM used)
), slots AS (
    SELECT log_day, slot, coalesce(size, 0) AS size FROM every_slot LEFT JOIN used USING (log_day, slot)
)
SELECT
    log_day, sum(size)::BIGINT AS bytes_count, list(size ORDER BY size)[274] * 8 / 300 AS p95_bps,
    max(size) * 8 / 300 AS peak_bps, first(slot ORDER BY size DESC, slot) AS peak_start
FROM slots GROUP BY log_day
