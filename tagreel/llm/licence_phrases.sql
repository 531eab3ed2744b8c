-- uses: document_words
-- Where the plainest licence notices stand in each document, word for word.
WITH phrases(label, phrase) AS (
    VALUES
        ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])
), places AS (
    SELECT doc_id, label,
        unnest([start FOR start IN range(len(terms)) IF terms[start + 1:start + len(phrase)] = phrase]) AS place
    FROM document_words JOIN phrases ON list_has_all(terms, phrase)
)
SELECT doc_id, any_value(len(terms)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM document_words LEFT JOIN places USING (doc_id)
GROUP BY doc_id
