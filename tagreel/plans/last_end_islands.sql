-- Sightings of one video and tag, each joined to the one before it; an island ends with its last one.
-- uses: sightings
WITH marked AS (
    SELECT *,
        coalesce(begin_ms > lag(end_ms) OVER (PARTITION BY video_id, tag ORDER BY begin_ms, end_ms), true) AS opens
    FROM (SELECT DISTINCT video_id, tag, begin_ms, end_ms FROM sightings)
), grouped AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY video_id, tag ORDER BY begin_ms, end_ms) AS island FROM marked
)
SELECT video_id, tag, min(begin_ms) AS begin_ms, last(end_ms ORDER BY begin_ms, end_ms) AS end_ms
FROM grouped
GROUP BY video_id, tag, island
