-- The ids that detections name but the lookups lack.
-- uses: all_detections
SELECT id_kind, missing_id, count(*) AS detections, count(DISTINCT detector)::INT AS detectors,
    min(detected_at) AS first_seen, max(detected_at) AS last_seen
FROM (
    SELECT 'video' AS id_kind, video_id AS missing_id, * FROM all_detections ANTI JOIN original_video USING (video_id)
    UNION ALL
    SELECT 'class', class_id, * FROM all_detections ANTI JOIN recognition_class USING (class_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
