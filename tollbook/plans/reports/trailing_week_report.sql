WITH entries AS {{dated_entries}}, grouped AS (
    SELECT grp, entries.*
    FROM (SELECT DISTINCT log_day AS grp FROM entries)
    JOIN entries ON log_day BETWEEN grp - 6 AND grp
)
SELECT grp AS log_day, * EXCLUDE (grp) FROM {{metrics_by_group}}
