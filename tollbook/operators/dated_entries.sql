-- The typed records of the years 1970 to 9999.
SELECT * FROM {{entry_records}} WHERE log_day IS NOT NULL
