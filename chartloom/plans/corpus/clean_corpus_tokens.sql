WITH cleaned AS (
    SELECT doc_id, lower(regexp_replace(coalesce(text, ''), '[\r\n[:punct:]0-9]', '', 'g')) AS text FROM documents
)
SELECT doc_id, regexp_extract_all(text, '[^ \t\v\f]+') AS words, CAST(len(words) AS INTEGER) AS n_words FROM cleaned
