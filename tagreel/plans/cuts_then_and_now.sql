-- The per-tag cuts of an earlier run, on 1 June 2024, and of today's run.
-- uses: accepted_rows
WITH runs AS (
    SELECT 'earlier' AS run, * FROM accepted_rows WHERE detected_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
    UNION ALL
    SELECT 'today', * FROM accepted_rows
), marked AS (
    SELECT *, row_number() OVER in_order AS row_no, coalesce(begin_ms > lag(end_ms) OVER in_order, true) AS opens
    FROM runs
    WINDOW in_order AS (
        PARTITION BY run, video_id, tag
        ORDER BY begin_ms, end_ms, object_img, class1_name, video_name, category, classify, area, release_time
    )
), grouped AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run, video_id, tag ORDER BY row_no) AS cut_no FROM marked
)
SELECT run, concat_ws('-', begin_ms, video_id, tag) AS cut_key, video_id, tag,
    greatest(begin_ms - 3000, 0) AS begin_ms,
    arg_max(end_ms, row_no) OVER (PARTITION BY run, video_id, tag, cut_no) + 3000 AS end_ms,
    class1_name, object_img, video_name, category, classify, area, release_time
FROM grouped
QUALIFY opens
