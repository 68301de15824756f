-- The valid lines of log_lines, with derived fields.
WITH records AS (SELECT * FROM {{classified_lines}} WHERE reason IS NULL)
SELECT * FROM {{derived_fields}}
