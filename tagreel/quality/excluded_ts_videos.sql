-- The videos left out for their format.
-- uses: valid_detections
SELECT video_id, min(original_url) FILTER (original_url LIKE '%.ts') AS media_addr,
    count(*) FILTER (original_url NOT LIKE '%.ts') > 0 AS has_other_url,
    (SELECT count(*) FROM valid_detections AS d WHERE d.video_id = v.video_id) AS detections,
    (SELECT count(DISTINCT class_id) FROM valid_detections AS d WHERE d.video_id = v.video_id) AS classes
FROM original_video AS v
WHERE video_id IS NOT NULL
GROUP BY video_id
HAVING media_addr IS NOT NULL
