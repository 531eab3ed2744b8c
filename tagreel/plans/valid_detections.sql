-- Detections with both ids and sound times.
-- uses: all_detections
SELECT * FROM all_detections
WHERE video_id IS NOT NULL AND class_id IS NOT NULL AND time_start BETWEEN 0 AND time_end
