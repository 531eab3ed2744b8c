-- Each tag's islands under six trial margins.
-- uses: sightings
WITH widened AS (
    SELECT margin_ms, video_id, tag, greatest(time_start - margin_ms, 0) AS opens_at, time_end + margin_ms AS ends_at
    FROM (SELECT *, unnest([0, 1000, 2000, 4000, 8000, 16000]) AS margin_ms FROM sightings)
), begins AS (
    SELECT *, max(ends_at) OVER (
        PARTITION BY margin_ms, video_id, tag ORDER BY opens_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM widened
), grouped AS (
    SELECT *, max(opens_at) FILTER (reach IS NULL OR opens_at > reach)
        OVER (PARTITION BY margin_ms, video_id, tag ORDER BY opens_at) AS island
    FROM begins
), lengths AS (
    SELECT margin_ms, tag, max(ends_at) - island AS length FROM grouped GROUP BY margin_ms, video_id, tag, island
)
SELECT margin_ms, tag, count(*) AS islands, sum(length)::BIGINT AS covered_ms, max(length) AS longest_ms,
    count(*) FILTER (length < 1000) AS short_islands
FROM lengths
GROUP BY ALL
