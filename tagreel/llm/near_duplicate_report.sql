-- uses: document_words
-- Each document's class of near copies, from counting the word pairs that any two documents share.
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_zip(lower_words[:greatest(len(words) - 1, 1)], lower_words[2:])) AS shingles
    FROM document_words
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM entries AS a JOIN entries AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
