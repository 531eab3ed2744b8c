-- Every combination of detection, dictionary row and catalogue row that the cut accepts, widened.
-- uses: valid_detections, playable_entries
SELECT video_id, class2_name AS tag, greatest(time_start - 4000, 0) AS begin_ms, time_end + 4000 AS end_ms,
    object_img, class1_name, video_name, category, classify, area, release_time, detected_at
FROM valid_detections
JOIN recognition_class USING (class_id)
JOIN playable_entries USING (video_id)
WHERE class_type IN ('1', '2', '3', '4') AND class2_name IS NOT NULL AND release_time IS NOT NULL
