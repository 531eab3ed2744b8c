-- Each detector's output and errors per UTC hour.
-- uses: all_detections
WITH judged AS (
    SELECT *, (time_start BETWEEN 0 AND time_end) IS NOT TRUE AS bad_time,
        (class_id IN (SELECT class_id FROM recognition_class)) IS NOT TRUE AS unknown_class
    FROM all_detections
)
SELECT detector, to_timestamp(floor(epoch(detected_at) / 3600) * 3600) AS hour_start, count(*) AS detections,
    count(*) FILTER (bad_time) AS bad_times, count(*) FILTER (unknown_class) AS unknown_classes,
    count(*) FILTER (coalesce(object_img, '') = '') AS no_image,
    count(*) FILTER (bad_time OR unknown_class) / count(*) AS error_rate
FROM judged
GROUP BY ALL
