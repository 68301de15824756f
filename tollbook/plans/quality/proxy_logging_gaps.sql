WITH feed AS {{dated_lines}}, neighbours AS (
    SELECT proxy, epoch_second AS last_second,
        lead(epoch_second) OVER (PARTITION BY proxy ORDER BY epoch_second) AS next_second
    FROM feed WHERE proxy IS NOT NULL
), gaps AS (
    SELECT *, next_second - last_second AS gap_seconds FROM neighbours WHERE next_second - last_second > 600
)
SELECT gaps.*, count(epoch_second) AS fleet_requests
FROM gaps LEFT JOIN feed ON epoch_second > last_second AND epoch_second < next_second
GROUP BY ALL
