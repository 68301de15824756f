"""Column expressions for access log records: derived fields, date arithmetic and IP addresses."""
