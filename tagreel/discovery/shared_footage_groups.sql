-- The videos connected by shared images.
-- uses: all_detections
WITH RECURSIVE uses AS (
    SELECT *
    FROM (SELECT DISTINCT object_img, video_id FROM all_detections WHERE video_id IS NOT NULL AND object_img <> '')
    QUALIFY count(*) OVER (PARTITION BY object_img) <= 10
), links AS (
    SELECT DISTINCT a.video_id, b.video_id AS other FROM uses AS a JOIN uses AS b USING (object_img)
    WHERE a.video_id <> b.video_id
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.video_id, l.other FROM reachable AS r JOIN links AS l ON l.video_id = r.other
)
SELECT video_id, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links AS l WHERE l.video_id = r.video_id) AS neighbours
FROM reachable AS r
GROUP BY video_id
