WITH grouped AS (
    SELECT 1 AS grp, * FROM {{entry_records}} WHERE epoch_second IS NOT NULL
), listed AS (SELECT 1 AS grp)
SELECT * EXCLUDE (grp, requests) FROM {{metrics_by_listed_group}}
