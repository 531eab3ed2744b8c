-- Each tag's ten videos with its longest island.
-- uses: playable_islands
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY end_ms - begin_ms DESC, video_id)::INT AS place,
    video_id, begin_ms, end_ms
FROM (
    SELECT * FROM playable_islands
    QUALIFY row_number() OVER (PARTITION BY video_id, tag ORDER BY end_ms - begin_ms DESC, begin_ms) = 1
)
QUALIFY place <= 10
