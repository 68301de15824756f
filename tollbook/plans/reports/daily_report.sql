WITH grouped AS (SELECT log_day AS grp, * FROM {{dated_entries}})
SELECT grp AS log_day, * EXCLUDE (grp) FROM {{metrics_by_group}}
