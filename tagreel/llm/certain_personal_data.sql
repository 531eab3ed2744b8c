-- The well-formed mail addresses, IP addresses, card numbers and phone numbers of each document.
WITH kinds(turn, kind, pattern) AS (
    VALUES
        (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
        (2, 'ip', '[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)'),
        (3, 'card', '[0-9]([\x20-]?[0-9])+'),
        (4, 'phone', '\+[0-9][\x20().0-9-]+[0-9]')
), found AS (
    SELECT doc_id, turn, kind, regexp_extract_all(text, pattern) AS spans, regexp_split_to_array(text, pattern) AS gaps
    FROM documents, kinds
), placed AS (
    SELECT *, regexp_extract_all(reverse(span), '[0-9]')::INTEGER[] AS digits,
        sum(length(gap) + length(span)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM (
        SELECT doc_id, turn, kind, unnest(spans) AS span, unnest(gaps[:len(spans)]) AS gap,
            generate_subscripts(spans, 1) AS number
        FROM found
    )
), certain AS (
    SELECT doc_id, turn, kind, stop - length(span) AS start, stop
    FROM placed
    WHERE CASE kind
        WHEN 'ip' THEN list_max(string_split(span, '.')::DOUBLE[]) <= 255
        WHEN 'card' THEN len(digits) BETWEEN 12 AND 19
            AND list_sum([if(place % 2 = 1, digit, digit * 2 % 10 + digit // 5) FOR digit, place IN digits]) % 10 = 0
        WHEN 'phone' THEN len(digits) BETWEEN 9 AND 15
        ELSE true
    END
)
SELECT doc_id,
    count(*) FILTER (kind = 'email') AS n_email, count(*) FILTER (kind = 'ip') AS n_ip,
    count(*) FILTER (kind = 'card') AS n_card, count(*) FILTER (kind = 'phone') AS n_phone,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, turn), '')) AS base_sha256
FROM documents LEFT JOIN certain USING (doc_id)
GROUP BY doc_id
