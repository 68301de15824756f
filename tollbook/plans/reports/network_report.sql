WITH entries AS {{entry_records}}, texts AS (
    SELECT client_ip AS dotted FROM entries UNION SELECT split_part(cidr, '/', 1) FROM client_networks
), octets AS (
    SELECT dotted, try_cast(string_split(dotted, '.') AS BIGINT[]) AS o
    FROM texts WHERE regexp_full_match(dotted, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
), addresses AS (
    SELECT dotted, o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS address
    FROM octets WHERE list_max(o) <= 255
), blocks AS (
    SELECT network_id, site, address, try_cast(split_part(cidr, '/', 2) AS INTEGER) AS bits
    FROM client_networks JOIN addresses ON dotted = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '[0-9.]+/[0-9]+') AND bits <= 32
), owners AS (
    SELECT a.dotted AS client_ip, network_id, site
    FROM addresses a JOIN blocks b ON xor(a.address, b.address) < pow(2, 32 - bits)
    WHERE a.dotted IN (SELECT client_ip FROM entries)
    QUALIFY row_number() OVER (PARTITION BY a.dotted ORDER BY bits DESC, network_id) = 1
), clients AS (
    SELECT network_id, site, client_ip, count(*) AS n, sum(bytes) AS bytes
    FROM entries LEFT JOIN owners USING (client_ip) GROUP BY ALL
)
SELECT
    network_id, site, sum(n)::BIGINT AS requests, count(*) AS client_count, sum(bytes)::BIGINT AS bytes_count,
    first(client_ip ORDER BY n DESC, client_ip) AS mfip_value, max(n) AS mfip_count
FROM clients GROUP BY network_id, site
