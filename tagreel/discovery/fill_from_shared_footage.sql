-- The findings that a video can borrow from others with the same footage.
-- uses: valid_detections, shared_footage_spans
WITH sides AS (
    SELECT video_a AS lender, video_b AS borrower, shift_ms, begin_ms, end_ms FROM shared_footage_spans
    UNION ALL
    SELECT video_b, video_a, -shift_ms, begin_ms + shift_ms, end_ms + shift_ms FROM shared_footage_spans
), offers AS (
    SELECT detector, borrower AS video_id, class_id, d.time_start + shift_ms AS time_start,
        d.time_end + shift_ms AS time_end, count(DISTINCT lender) AS lenders, min(lender) AS lender_id
    FROM valid_detections AS d
    JOIN sides ON d.video_id = lender AND d.time_start >= begin_ms AND d.time_end <= end_ms
    GROUP BY ALL
)
SELECT o.*
FROM offers AS o
ANTI JOIN valid_detections AS own
    ON (own.detector, own.video_id, own.class_id) = (o.detector, o.video_id, o.class_id)
    AND own.time_start <= o.time_end AND o.time_start <= own.time_end
