WITH grouped AS (
    SELECT *, unnest([
        {'grain': 'proxy_day', 'proxy': proxy, 'log_day': log_day},
        {'grain': 'proxy', 'proxy': proxy, 'log_day': NULL},
        {'grain': 'fleet', 'proxy': NULL, 'log_day': NULL}
    ]) AS grp
    FROM {{dated_lines}}
)
SELECT grp.grain, grp.proxy, grp.log_day, * EXCLUDE (grp, client_count) FROM {{metrics_by_group}}
