-- How much of each video is tagged, and how densely.
-- uses: timeline_points
SELECT video_id, max(point_ms) AS span_ms,
    sum(next_ms - point_ms) FILTER (active > 0)::BIGINT AS covered_ms,
    coalesce(sum(next_ms - point_ms) FILTER (active > 1), 0)::BIGINT AS multi_tag_ms,
    max(active) AS peak_tags, first(point_ms ORDER BY active DESC, point_ms) AS peak_at_ms,
    covered_ms / span_ms AS coverage,
    (SELECT sum(end_ms - begin_ms) FROM islands AS i WHERE i.video_id = p.video_id) / covered_ms AS mean_tags
FROM timeline_points AS p
GROUP BY video_id
