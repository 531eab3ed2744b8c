-- Each video's detections grouped by pauses of over half an hour.
-- uses: all_detections
WITH marked AS (
    SELECT *,
        epoch_us(detected_at) - lag(epoch_us(detected_at)) OVER (PARTITION BY video_id ORDER BY detected_at) AS pause
    FROM all_detections
    WHERE video_id IS NOT NULL
), grouped AS (
    SELECT *, count(*) FILTER (pause > 1800 * 1000000) OVER (PARTITION BY video_id ORDER BY detected_at) AS run
    FROM marked
)
SELECT video_id, min(detected_at) AS first_at, max(detected_at) AS last_at, count(*) AS detections,
    count(DISTINCT detector)::INT AS detectors
FROM grouped
GROUP BY video_id, run
