-- The rows of `records` with every derived field. log_day is null outside the years 1970 to 9999.
SELECT
    *,
    try_cast(trunc(ts) AS BIGINT) AS epoch_second,
    CASE WHEN ts >= 0 AND ts < 253402300800
        THEN DATE '1970-01-01' + try_cast(try_cast(trunc(ts) AS BIGINT) // 86400 AS INTEGER) END AS log_day,
    coalesce(header_size + response_size, 0) AS bytes,
    try_cast(regexp_extract(response_code, '(?:^|/)([0-9]{3})$', 1) AS INTEGER) AS status,
    nullif(nullif(lower(regexp_replace(regexp_replace(
        regexp_extract(regexp_replace(url, '^[A-Za-z]+://', ''), '^[^/?#]*'),
        '(?s)^.*@', ''), ':[0-9]+$', '')), ''), '-') AS host,
    coalesce(nullif(nullif(lower(split_part(response_type, ';', 1)), ''), '-'), 'unknown') AS media_type,
    coalesce(user_name <> '-', false) AS is_named
FROM records
