-- Each text without the lines that five or more sources show, counted exactly.
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
    )
), judged AS (
    SELECT *, trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 5 AS goes FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
    if(text IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
