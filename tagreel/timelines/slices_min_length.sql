-- The pieces of at least a second between the bounds of a video's last-end islands.
-- uses: last_end_islands
WITH pieces AS (
    SELECT video_id, point AS slice_begin, lead(point) OVER (PARTITION BY video_id ORDER BY point) AS slice_end
    FROM (SELECT DISTINCT video_id, unnest([begin_ms, end_ms]) AS point FROM last_end_islands)
)
SELECT p.video_id, slice_begin, slice_end, count(*) AS tag_count,
    greatest(slice_begin - 3000, 0) || '_' || (slice_end + 3000) AS time_label,
    slice_end + 3000 - greatest(slice_begin - 3000, 0) AS padded_ms
FROM pieces AS p
JOIN last_end_islands AS i ON i.video_id = p.video_id AND begin_ms <= slice_begin AND slice_end <= end_ms
WHERE slice_end - slice_begin >= 1000
GROUP BY p.video_id, slice_begin, slice_end
