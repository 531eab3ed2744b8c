-- The ids with more than one lookup row.
-- uses: all_detections
WITH ids AS (
    SELECT 'class' AS id_kind, class_id AS lookup_id, count(*) AS lookup_rows, count(DISTINCT c) AS versions,
        concat_ws(',',
            CASE WHEN count(DISTINCT [class1_name]) > 1 THEN 'class1_name' END,
            CASE WHEN count(DISTINCT [class2_name]) > 1 THEN 'class2_name' END,
            CASE WHEN count(DISTINCT [class_type]) > 1 THEN 'class_type' END
        ) AS differing,
        (SELECT count(*) FROM all_detections AS d WHERE d.class_id = c.class_id) AS detections
    FROM recognition_class AS c
    GROUP BY class_id
    UNION ALL
    SELECT 'video', video_id, count(*), count(DISTINCT v),
        concat_ws(',',
            CASE WHEN count(DISTINCT [area]) > 1 THEN 'area' END,
            CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
            CASE WHEN count(DISTINCT [classify]) > 1 THEN 'classify' END,
            CASE WHEN count(DISTINCT [original_url]) > 1 THEN 'original_url' END,
            CASE WHEN count(DISTINCT [release_time]) > 1 THEN 'release_time' END,
            CASE WHEN count(DISTINCT [video_name]) > 1 THEN 'video_name' END
        ),
        (SELECT count(*) FROM all_detections AS d WHERE d.video_id = v.video_id)
    FROM original_video AS v
    GROUP BY video_id
)
SELECT *, detections * (lookup_rows - 1) AS extra_rows FROM ids WHERE lookup_id IS NOT NULL AND lookup_rows > 1
