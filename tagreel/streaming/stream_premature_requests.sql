-- The requests that detections of their video followed within ten minutes.
-- uses: all_detections
SELECT request_id, video_id, count(*) AS detections, max(detected_at) AS last_detected_at
FROM (SELECT DISTINCT * FROM cut_requests) JOIN all_detections USING (video_id)
WHERE epoch_us(detected_at) - epoch_us(requested_at) BETWEEN 1 AND 600 * 1000000
GROUP BY ALL
