-- The pairs of tags whose islands overlap.
-- uses: islands
SELECT tag_a, tag_b, count(*) AS meetings, sum(shared_ms)::BIGINT AS together_ms, max(shared_ms) AS longest_ms,
    count(DISTINCT video_id) AS videos
FROM (
    SELECT video_id, a.tag AS tag_a, b.tag AS tag_b,
        least(a.end_ms, b.end_ms) - greatest(a.begin_ms, b.begin_ms) AS shared_ms
    FROM islands AS a JOIN islands AS b USING (video_id)
    WHERE a.begin_ms < b.end_ms AND b.begin_ms < a.end_ms AND a.tag < b.tag
)
GROUP BY ALL
