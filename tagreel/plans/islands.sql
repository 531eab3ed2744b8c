-- Sightings of one video and tag, united where they overlap or touch.
-- uses: sightings
WITH begins AS (
    SELECT *, max(end_ms) OVER (
        PARTITION BY video_id, tag ORDER BY begin_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM sightings
), grouped AS (
    SELECT *, max(begin_ms) FILTER (reach IS NULL OR begin_ms > reach)
        OVER (PARTITION BY video_id, tag ORDER BY begin_ms) AS island
    FROM begins
)
SELECT video_id, tag, min(begin_ms) AS begin_ms, max(end_ms) AS end_ms, count(*) AS detections,
    first(object_img ORDER BY begin_ms, end_ms, object_img NULLS LAST) AS first_img,
    max(detected_at) AS last_detected_at
FROM grouped
GROUP BY video_id, tag, island
