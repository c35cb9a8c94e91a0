SELECT word, count(*) AS n_occurrences, CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank
FROM (SELECT unnest(words) AS word FROM $clean_corpus_tokens)
GROUP BY word
HAVING count(*) >= 20
QUALIFY rank <= 1000
