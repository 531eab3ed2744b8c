-- The joined rows that the cut can't use, with their reasons.
-- uses: all_detections, unplayable_videos
SELECT detector, video_id, class_id, class2_name AS tag, time_start, time_end, object_img,
    CASE
        WHEN class_type IS NULL THEN 'null_class_type'
        WHEN class_type NOT IN ('1', '2', '3', '4') OR unplayable THEN NULL
        WHEN class2_name IS NULL THEN 'null_tag'
        WHEN time_start IS NULL OR time_end IS NULL THEN 'null_time'
        WHEN time_end < time_start THEN 'end_before_start'
        WHEN time_start < 0 THEN 'negative_time'
        WHEN release_time IS NULL THEN 'null_release_time'
    END AS reason
FROM all_detections
JOIN recognition_class USING (class_id)
JOIN original_video USING (video_id)
LEFT JOIN (SELECT *, true AS unplayable FROM unplayable_videos) USING (video_id)
WHERE reason IS NOT NULL
