WITH entries AS {{dated_entries}}, seconds AS (
    SELECT epoch_second, count(*) AS n FROM entries GROUP BY ALL
), hot AS (
    SELECT *, epoch_second - row_number() OVER (ORDER BY epoch_second) AS burst
    FROM seconds WHERE n * (SELECT count(*) FROM seconds) > 2 * (SELECT count(*) FROM entries)
), leaders AS (
    SELECT burst, client_ip AS mfip_value, count(*) AS mfip_count
    FROM entries JOIN hot USING (epoch_second) GROUP BY burst, client_ip
    QUALIFY row_number() OVER (PARTITION BY burst ORDER BY count(*) DESC, client_ip) = 1
)
SELECT
    min(epoch_second) AS start_second, max(epoch_second) AS end_second,
    sum(n)::BIGINT AS requests, max(n) AS eps_max, mfip_value, mfip_count
FROM hot JOIN leaders USING (burst) GROUP BY burst, mfip_value, mfip_count
