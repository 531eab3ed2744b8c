-- The scene ends that lie inside no face and no action.
-- uses: valid_detections
SELECT video_id, point_ms,
    point_ms - max(time_end) FILTER (time_end <= point_ms) AS quiet_before_ms,
    min(time_start) FILTER (time_start >= point_ms) - point_ms AS quiet_after_ms
FROM (SELECT DISTINCT video_id, time_end AS point_ms FROM valid_detections WHERE detector = 'scene')
LEFT JOIN (SELECT * FROM valid_detections WHERE detector IN ('face', 'behavior')) USING (video_id)
GROUP BY video_id, point_ms
HAVING count(*) FILTER (time_start < point_ms AND point_ms < time_end) = 0
