-- The stretches of at least a second that a face and an object share.
-- uses: valid_detections
WITH begins AS (
    SELECT *, max(time_end) OVER (
        PARTITION BY detector, video_id, class_id ORDER BY time_start RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM valid_detections
), grouped AS (
    SELECT *, max(time_start) FILTER (reach IS NULL OR time_start > reach)
        OVER (PARTITION BY detector, video_id, class_id ORDER BY time_start) AS opens_at
    FROM begins
), tracks AS (
    SELECT detector, video_id, class_id, opens_at, max(time_end) AS ends_at FROM grouped GROUP BY ALL
)
SELECT video_id, f.class_id AS face_class_id, o.class_id AS object_class_id,
    greatest(f.opens_at, o.opens_at) AS begin_ms, least(f.ends_at, o.ends_at) AS end_ms
FROM tracks AS f JOIN tracks AS o USING (video_id)
WHERE f.detector = 'face' AND o.detector = 'object' AND end_ms - begin_ms >= 1000
