-- The screen time that two searches both want.
-- uses: match_saved_searches
WITH slots AS (
    SELECT *, sum(end_ms - begin_ms) OVER (PARTITION BY search_id) AS total_ms FROM match_saved_searches
)
SELECT a.search_id AS search_a, b.search_id AS search_b,
    sum(least(a.end_ms, b.end_ms) - greatest(a.begin_ms, b.begin_ms))::BIGINT AS shared_ms,
    count(DISTINCT video_id) AS videos, shared_ms / a.total_ms AS share_a, shared_ms / b.total_ms AS share_b
FROM slots AS a JOIN slots AS b USING (video_id)
WHERE a.search_id < b.search_id AND a.begin_ms < b.end_ms AND b.begin_ms < a.end_ms
GROUP BY a.search_id, b.search_id, a.total_ms, b.total_ms
