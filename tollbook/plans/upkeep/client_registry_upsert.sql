SELECT
    client_ip, min(epoch_second) AS first_second, max(epoch_second) AS last_second,
    count(*) AS requests, sum(bytes)::BIGINT AS bytes_count,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
        AS merge_action
FROM (
    SELECT client_ip, epoch_second, bytes, false AS is_new FROM {{dated_entries}}
    UNION ALL SELECT client_ip, epoch_second, bytes, true FROM {{dated_lines}}
)
GROUP BY client_ip
