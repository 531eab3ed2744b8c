-- The four detection tables as one.
SELECT detector, media_id AS video_id, class_id, time_start, time_end, object_img, detected_at
FROM (
    SELECT 'behavior' AS detector, * FROM recognition_behavior
    UNION ALL SELECT 'face', * FROM recognition_face
    UNION ALL SELECT 'object', * FROM recognition_object
    UNION ALL SELECT 'scene', * FROM recognition_scene
)
