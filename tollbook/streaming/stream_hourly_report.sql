WITH grouped AS (SELECT epoch_second // 3600 * 3600 AS grp, * FROM {{dated_entries}})
SELECT grp AS hour_start, * EXCLUDE (grp, client_count) FROM {{metrics_by_group}}
