-- What each detector saw in each minute of a video.
-- uses: valid_detections
WITH minutes AS (
    SELECT *, unnest(generate_series(time_start // 60000, (time_end - 1) // 60000)) AS minute_no
    FROM valid_detections
    WHERE time_end > time_start
), steps AS (
    SELECT video_id, minute_no, detector, class_id, unnest([1, -1]) AS step,
        unnest([greatest(time_start, 60000 * minute_no), least(time_end, 60000 * (minute_no + 1))]) AS point
    FROM minutes
), pieces AS (
    SELECT *,
        CASE WHEN sum(step) OVER in_cell > 0 THEN lead(point) OVER in_cell - point END AS cell_ms,
        CASE WHEN sum(step) OVER in_class > 0 THEN lead(point) OVER in_class - point END AS class_ms
    FROM steps
    WINDOW in_cell AS (PARTITION BY video_id, minute_no, detector ORDER BY point),
        in_class AS (PARTITION BY video_id, minute_no, detector, class_id ORDER BY point)
)
SELECT video_id, minute_no, detector, count(*) AS classes, sum(cell_ms)::BIGINT AS covered_ms,
    first(class_id ORDER BY class_ms DESC, class_id) AS top_class_id
FROM (
    SELECT video_id, minute_no, detector, class_id, sum(cell_ms) AS cell_ms, sum(class_ms) AS class_ms
    FROM pieces
    GROUP BY ALL
)
GROUP BY ALL
