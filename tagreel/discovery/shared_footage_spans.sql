-- The shifts in time that at least three shared stills of two videos agree on.
-- uses: all_detections
WITH stills AS (
    SELECT object_img, video_id, min(time_start) FILTER (time_start BETWEEN 0 AND time_end) AS first_ms
    FROM all_detections
    WHERE video_id IS NOT NULL AND object_img <> ''
    GROUP BY object_img, video_id
    QUALIFY count(*) OVER (PARTITION BY object_img) <= 10
)
SELECT a.video_id AS video_a, b.video_id AS video_b, b.first_ms - a.first_ms AS shift_ms,
    min(a.first_ms) AS begin_ms, max(a.first_ms) AS end_ms, count(*) AS stills
FROM stills AS a JOIN stills AS b ON a.object_img = b.object_img AND a.video_id < b.video_id
WHERE a.first_ms IS NOT NULL AND b.first_ms IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
