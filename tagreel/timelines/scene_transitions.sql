-- Which scene follows which.
-- uses: valid_detections
WITH steps AS (
    SELECT video_id, lag(class_id) OVER in_order AS from_class_id, class_id AS to_class_id,
        time_start - lag(time_end) OVER in_order AS gap
    FROM (SELECT DISTINCT video_id, class_id, time_start, time_end FROM valid_detections WHERE detector = 'scene')
    WINDOW in_order AS (PARTITION BY video_id ORDER BY time_start, time_end, class_id)
)
SELECT from_class_id, to_class_id, count(*) AS transitions, count(DISTINCT video_id) AS videos,
    count(*) / sum(count(*)) OVER (PARTITION BY from_class_id) AS probability
FROM steps
WHERE from_class_id <> to_class_id AND gap <= 8000
GROUP BY from_class_id, to_class_id
