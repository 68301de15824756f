WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 19)) AS start,
           unnest([array_to_string(words[i + 1:i + 20], ' ') FOR i IN range(len(words) - 19)]) AS passage
    FROM texts
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1
), covered AS (
    SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
