WITH reviews AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM labels) AS training,
           regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{Nd}]+') AS words
    FROM documents
), tokens AS (
    SELECT doc_id, training, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM reviews
), vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS token_id FROM tokens WHERE training GROUP BY word
), encoded AS (
    SELECT doc_id, list(token_id ORDER BY place DESC) AS backwards FROM tokens JOIN vocabulary USING (word) GROUP BY doc_id
)
SELECT doc_id, training, list_reverse(coalesce(backwards, [])[:longest]) AS token_ids, (longest - len(token_ids))::INT AS padding
FROM reviews LEFT JOIN encoded USING (doc_id), (SELECT coalesce(max(len(words)), 0) AS longest FROM reviews WHERE training)
