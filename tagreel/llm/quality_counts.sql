-- uses: document_words
-- The counts of each text that need no vocabulary, and whether it is too short or too repetitive.
WITH triples AS (
    SELECT doc_id, unnest([words[start:start + 2] FOR start IN range(1, len(words) - 1)]) AS triple,
        unnest(range(1, len(words) - 1)) AS start
    FROM document_words
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), texts AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
