-- uses: document_words
-- Each document's size, with the size and target of its source. The sources share 150% of all words by the
-- weights 5, 2, 1, and get at most twice their size. Those with the least size per weight are capped first.
WITH sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM document_words
    GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER capped, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS per_weight
    FROM sources
    WINDOW capped AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, len(words) AS size, source_size,
    least(2 * source_size, weight * (SELECT max(per_weight) FROM levels)) AS target
FROM document_words AS docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source
