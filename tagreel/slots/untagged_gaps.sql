-- The stretches of at least a second before or between a video's islands.
-- uses: timeline_points
WITH gaps AS (
    SELECT video_id, point_ms AS begin_ms, next_ms AS end_ms FROM timeline_points WHERE active = 0
    UNION ALL
    SELECT video_id, 0, min(point_ms) FROM timeline_points GROUP BY video_id
)
SELECT *,
    (SELECT min(tag) FROM islands AS i WHERE i.video_id = g.video_id AND i.end_ms = g.begin_ms) AS tag_before,
    (SELECT min(tag) FROM islands AS i WHERE i.video_id = g.video_id AND i.begin_ms = g.end_ms) AS tag_after
FROM gaps AS g
WHERE end_ms - begin_ms >= 1000
