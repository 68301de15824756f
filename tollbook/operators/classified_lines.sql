-- Every row of log_lines with its ten fields, and the reason if it is no valid record.
WITH tokenized AS (
    SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS tokens FROM log_lines
), typed AS (
    SELECT
        line_id, proxy, received_at, line,
        CASE WHEN regexp_full_match(tokens[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(tokens[1] AS DOUBLE) END AS ts,
        CASE WHEN regexp_full_match(tokens[2], '[+-]?[0-9]+')
            THEN try_cast(tokens[2] AS BIGINT) END AS header_size,
        tokens[3] AS client_ip,
        tokens[4] AS response_code,
        CASE WHEN regexp_full_match(tokens[5], '[+-]?[0-9]+')
            THEN try_cast(tokens[5] AS BIGINT) END AS response_size,
        tokens[6] AS http_method,
        tokens[7] AS url,
        tokens[8] AS user_name,
        tokens[9] AS destination_ip,
        tokens[10] AS response_type
    FROM tokenized
)
SELECT *, CASE
    WHEN response_type IS NULL THEN 'too_few_fields'
    WHEN ts IS NULL OR ts < -pow(2, 63) OR ts >= pow(2, 63) THEN 'bad_timestamp'
    WHEN header_size IS NULL THEN 'bad_header_size'
    WHEN response_size IS NULL THEN 'bad_response_size'
END AS reason
FROM typed
