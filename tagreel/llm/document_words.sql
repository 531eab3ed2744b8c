-- Each document with a text that is never null, its words, and its words and terms with A to Z lower-cased.
SELECT doc_id, source, text,
    regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
    regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS lower_words,
    regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS terms
FROM (
    SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM (SELECT doc_id, source, coalesce(text, '') AS text FROM documents)
)
