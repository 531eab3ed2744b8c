-- Each request set against all detections of its video.
-- uses: all_detections
SELECT request_id, video_id,
    count(*) FILTER (detected_at <= requested_at) AS known,
    count(*) FILTER (detected_at > requested_at) AS later,
    max(detected_at) FILTER (detected_at <= requested_at) AS last_known_at,
    min(detected_at) FILTER (detected_at > requested_at) AS next_at,
    CASE WHEN later > 0 THEN 'stale' WHEN known > 0 THEN 'fresh' ELSE 'empty' END AS status
FROM (SELECT DISTINCT * FROM cut_requests WHERE video_id IS NOT NULL)
LEFT JOIN all_detections USING (video_id)
GROUP BY request_id, video_id
