-- All rows of log_entries, with derived fields.
WITH records AS (SELECT * FROM log_entries)
SELECT * FROM {{derived_fields}}
