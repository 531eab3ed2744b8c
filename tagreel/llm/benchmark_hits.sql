-- uses: document_words
-- How many of each document's terms lie in ten consecutive terms of an item, or in the whole of a shorter one.
WITH items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS terms
    FROM benchmark
), wanted AS (
    SELECT item_id, terms[start:start + 9] AS run
    FROM items, unnest(range(1, greatest(len(terms) - 8, 2))) AS starts(start)
    WHERE len(terms) > 0
), runs AS (
    SELECT doc_id, unnest([terms[start:start + width - 1] FOR start IN range(1, len(terms) - width + 2)]) AS run,
        unnest(range(1, len(terms) - width + 2)) AS start
    FROM document_words, (SELECT DISTINCT len(run) AS width FROM wanted)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS place FROM runs JOIN wanted USING (run)
)
SELECT doc_id, any_value(len(terms)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
