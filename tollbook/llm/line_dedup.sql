WITH texts AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), places AS (
    SELECT doc_id, unnest(range(len(lines))) AS place, unnest(lines) AS line FROM texts
), windows AS (
    SELECT *, list(line) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS run
    FROM places
), judged AS (
    SELECT *, len(run) = 3 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS covered FROM judged
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT covered), '') AS kept,
           count(*) AS n_lines, count(*) FILTER (covered) AS n_removed
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
