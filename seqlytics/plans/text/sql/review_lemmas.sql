WITH occurrences AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word FROM documents
),
vocabulary AS (SELECT word, count(*) AS occurrences FROM occurrences GROUP BY word),
rules(ending, replacement) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'), ('ches', 'ch'), ('shes', 'sh'),
           ('men', 'man'), ('ies', 'y')
),
candidates AS (
    SELECT word, left(word, length(word) - length(ending)) || replacement AS candidate
    FROM vocabulary JOIN rules ON ends_with(word, ending) AND NOT ends_with(word, 'ss')
),
best AS (
    SELECT word, first(candidate ORDER BY length(candidate), candidate) AS candidate
    FROM candidates
    WHERE length(candidate) >= 3 AND candidate IN (SELECT word FROM vocabulary)
    GROUP BY word
),
lemmas AS (SELECT word, occurrences, coalesce(candidate, word) AS lemma FROM vocabulary LEFT JOIN best USING (word)),
totals AS (
    SELECT lemma, count(*) AS lemma_occurrences, count(DISTINCT doc_id) AS lemma_documents
    FROM occurrences JOIN lemmas USING (word)
    GROUP BY lemma
)
SELECT word, occurrences, lemma, lemma_occurrences, lemma_documents FROM lemmas JOIN totals USING (lemma)
