-- The screen time that the last-end rule loses.
-- uses: islands, last_end_islands
SELECT video_id, tag, m.n AS islands_max, l.n AS islands_last,
    m.covered AS covered_max_ms, l.covered AS covered_last_ms,
    m.covered - l.covered AS lost_ms
FROM (SELECT video_id, tag, count(*) AS n, sum(end_ms - begin_ms)::BIGINT AS covered FROM islands GROUP BY ALL) AS m
JOIN (
    SELECT video_id, tag, count(*) AS n, sum(end_ms - begin_ms)::BIGINT AS covered FROM last_end_islands GROUP BY ALL
) AS l
    USING (video_id, tag)
WHERE lost_ms > 0
