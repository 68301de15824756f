-- The valid lines of the years 1970 to 9999.
SELECT * FROM {{line_records}} WHERE log_day IS NOT NULL
