-- The islands, numbered within their video and tag.
-- uses: islands
SELECT video_id, tag, row_number() OVER (PARTITION BY video_id, tag ORDER BY begin_ms) AS island_no,
    begin_ms, end_ms, detections, first_img
FROM islands
