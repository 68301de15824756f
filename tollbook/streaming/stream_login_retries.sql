WITH entries AS (
    SELECT * FROM {{dated_entries}} WHERE url IS NOT NULL
), retries AS (
    SELECT * FROM entries WHERE is_named AND status IS DISTINCT FROM 407
)
SELECT c.client_ip, c.url, c.ts AS challenge_ts, r.ts AS retry_ts, r.user_name
FROM entries c LEFT JOIN retries r ON r.client_ip = c.client_ip AND r.url = c.url AND r.ts - c.ts BETWEEN 0 AND 10
WHERE c.status = 407
QUALIFY row_number() OVER (PARTITION BY c.client_ip, c.url, c.ts ORDER BY r.ts, r.user_name) = 1
