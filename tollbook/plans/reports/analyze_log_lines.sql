WITH grouped AS (SELECT 1 AS grp, * FROM {{line_records}}), listed AS (SELECT 1 AS grp)
SELECT * EXCLUDE (grp, requests) FROM {{metrics_by_listed_group}}
