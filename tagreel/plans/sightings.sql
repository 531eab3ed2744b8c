-- Each valid detection once per standard tag of its class, with its widened bounds.
-- uses: valid_detections
SELECT *, greatest(time_start - 4000, 0) AS begin_ms, time_end + 4000 AS end_ms
FROM valid_detections
JOIN (
    SELECT DISTINCT class_id, class2_name AS tag FROM recognition_class
    WHERE class_type IN ('1', '2', '3', '4') AND class2_name IS NOT NULL
) USING (class_id)
