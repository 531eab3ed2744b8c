-- Every raw detection counted by what the cut does with it.
-- uses: all_detections, unplayable_videos
WITH standard AS (
    SELECT * FROM recognition_class WHERE class_type IN ('1', '2', '3', '4')
), judged AS (
    SELECT detector, video_id, CASE
        WHEN (class_id IN (SELECT class_id FROM recognition_class)) IS NOT TRUE THEN 'unknown_class'
        WHEN (video_id IN (SELECT video_id FROM original_video)) IS NOT TRUE THEN 'unknown_video'
        WHEN (class_id IN (SELECT class_id FROM standard)) IS NOT TRUE THEN 'custom_class'
        WHEN video_id IN (SELECT video_id FROM unplayable_videos) THEN 'ts_video'
        WHEN (class_id IN (SELECT class_id FROM standard WHERE class2_name IS NOT NULL)) IS NOT TRUE THEN 'null_tag'
        WHEN (time_start BETWEEN 0 AND time_end) IS NOT TRUE THEN 'bad_time'
        WHEN (video_id IN (SELECT video_id FROM original_video WHERE release_time IS NOT NULL)) IS NOT TRUE
            THEN 'null_release_time'
        ELSE 'used'
    END AS outcome
    FROM all_detections
)
SELECT detector, outcome, count(*) AS detections, count(DISTINCT video_id) AS videos,
    count(*) / sum(count(*)) OVER (PARTITION BY detector) AS row_share
FROM judged
GROUP BY detector, outcome
