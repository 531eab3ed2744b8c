-- Each catalogued video's valid detections by detector.
-- uses: valid_detections
SELECT video_id,
    count(*) FILTER (detector = 'behavior') AS behavior_rows,
    count(*) FILTER (detector = 'face') AS face_rows,
    count(*) FILTER (detector = 'object') AS object_rows,
    count(*) FILTER (detector = 'scene') AS scene_rows,
    concat_ws(',',
        CASE WHEN behavior_rows = 0 THEN 'behavior' END, CASE WHEN face_rows = 0 THEN 'face' END,
        CASE WHEN object_rows = 0 THEN 'object' END, CASE WHEN scene_rows = 0 THEN 'scene' END
    ) AS missing_detectors,
    max(detected_at) AS last_detected_at
FROM (SELECT DISTINCT video_id FROM original_video WHERE video_id IS NOT NULL)
LEFT JOIN valid_detections USING (video_id)
GROUP BY video_id
