-- uses: document_words
-- Each document's log-probability under the add-one word counts of the documents that are not held out.
-- DuckDB has no CRC-32, so it is taken bit by bit, with the standard polynomial.
WITH folded AS (
    SELECT doc_id, lower_words, xor(4294967295, list_reduce(
        [(ascii((doc_id::VARCHAR)[place // 8 + 1]) >> (place % 8)) & 1 FOR place IN range(8 * length(doc_id::VARCHAR))],
        lambda crc, next_bit: xor(crc >> 1, 3988292384 * (xor(crc, next_bit) & 1)),
        4294967295
    )) % 7 = 2 AS held_out
    FROM document_words
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(lower_words, ' ')) AS token FROM folded
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    fsum(log10((coalesce(n, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
