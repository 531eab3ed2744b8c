-- Screen time at each depth of the tag hierarchy.
-- uses: valid_detections
WITH levels AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth FROM valid_detections JOIN recognition_class USING (class_id)
    WHERE class_type IN ('1', '2', '3', '4') AND class2_name IS NOT NULL
), steps AS (
    SELECT depth, video_id, CASE WHEN depth >= 1 THEN class_type END AS class_type,
        CASE WHEN depth >= 2 THEN class1_name END AS parent, CASE WHEN depth = 3 THEN class2_name END AS tag,
        unnest([time_start, time_end]) AS point, unnest([1, -1]) AS step
    FROM levels
), pieces AS (
    SELECT *, lead(point) OVER so_far - point AS length, sum(step) OVER so_far AS active
    FROM steps
    WINDOW so_far AS (PARTITION BY depth, class_type, parent, tag, video_id ORDER BY point)
)
SELECT depth, class_type, parent, tag, coalesce(sum(length) FILTER (active > 0), 0)::BIGINT AS screen_ms,
    count(DISTINCT video_id) AS videos
FROM pieces
GROUP BY ALL
