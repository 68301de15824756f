SELECT line_id, proxy, line, reason FROM {{classified_lines}} WHERE reason IS NOT NULL
