WITH requested AS (
    SELECT * FROM {{entry_records}}
), governed AS (
    SELECT rule_id, host, response_code FROM requested JOIN {{host_rules}} USING (host)
), counted AS (
    SELECT
        rule_id, domain_name, category, blocked,
        count(DISTINCT host) AS host_count,
        count(host) AS requests,
        count(*) FILTER (contains(response_code, 'DENIED')) AS denied_requests,
        count(*) FILTER (NOT contains(response_code, 'DENIED')) AS served_requests
    FROM domain_rules LEFT JOIN governed USING (rule_id)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN rule_id NOT IN (SELECT min(rule_id) FROM domain_rules GROUP BY lower(domain_name)) THEN 'duplicate'
    WHEN requests = 0 THEN 'unused'
    WHEN blocked AND served_requests > 0 THEN 'leaking'
    ELSE 'sound'
END AS finding
FROM counted
