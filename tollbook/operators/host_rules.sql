-- The governing rule of each host in `requested` that has one.
SELECT host, rule_id, category, blocked
FROM (SELECT DISTINCT host FROM requested)
JOIN domain_rules ON ends_with('.' || host, '.' || lower(domain_name))
QUALIFY row_number() OVER (PARTITION BY host ORDER BY length(domain_name) DESC, rule_id) = 1
