WITH requested AS {{line_records}}
SELECT DISTINCT line_id, proxy, client_ip, user_name, host, response_code, rule_id
FROM requested JOIN {{host_rules}} USING (host)
WHERE blocked AND NOT contains(response_code, 'DENIED')
