-- Each benchmark item's 50 best documents by integer BM25, from a full table of postings.
WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', 0, item_id, text FROM benchmark
),
terms AS (
    SELECT side, row_no, id,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
postings AS (SELECT row_no, id AS doc_id, term, count(*) AS tf FROM terms WHERE side = 'document' GROUP BY ALL),
corpus AS (SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM postings),
impacts AS (
    SELECT postings.*,
           CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS BIGINT) AS weight,
           50 + (50 * sum(tf) OVER (PARTITION BY row_no) * n_docs) // n_terms AS m
    FROM postings, corpus
),
scores AS (
    SELECT item_id, row_no, doc_id, CAST(sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * m))) AS BIGINT) AS score
    FROM impacts JOIN (SELECT DISTINCT id AS item_id, term FROM terms WHERE side = 'item') USING (term)
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
