WITH feed AS {{line_records}}, grouped AS (
    SELECT 'all' AS grp, * FROM feed
    UNION ALL SELECT DISTINCT ON (line_id) 'line_id', * FROM feed
    UNION ALL SELECT DISTINCT ON (proxy, line) 'text', * FROM feed
), listed AS (SELECT unnest(['all', 'line_id', 'text']) AS grp)
SELECT grp AS basis, * EXCLUDE (grp) FROM {{metrics_by_listed_group}}
