SELECT reason, count(*) AS line_count, count(*) / (SELECT count(*) FROM log_lines) AS share
FROM {{rejected_lines}} GROUP BY reason
