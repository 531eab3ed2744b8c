-- Each object detection with the scene that it overlaps most.
-- uses: valid_detections
SELECT DISTINCT ON (o.video_id, o.class_id, o.time_start, o.time_end)
    o.video_id, o.class_id, o.time_start, o.time_end, s.class_id AS scene_class_id, s.time_start AS scene_start,
    CASE WHEN s.class_id IS NOT NULL
        THEN least(o.time_end, s.time_end) - greatest(o.time_start, s.time_start) END AS overlap_ms
FROM (SELECT * FROM valid_detections WHERE detector = 'object') AS o
LEFT JOIN (SELECT * FROM valid_detections WHERE detector = 'scene') AS s
    ON s.video_id = o.video_id AND s.time_start <= o.time_end AND o.time_start <= s.time_end
ORDER BY o.video_id, o.class_id, o.time_start, o.time_end, overlap_ms DESC, scene_start DESC, scene_class_id
