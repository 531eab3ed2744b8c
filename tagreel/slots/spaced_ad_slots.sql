-- Each video's islands taken one after another, at least a minute apart.
-- uses: playable_islands
WITH RECURSIVE firsts AS (
    SELECT DISTINCT ON (video_id, begin_ms) * FROM playable_islands ORDER BY video_id, begin_ms, end_ms DESC, tag
), successors AS (
    SELECT f.*, n.begin_ms AS next_begin
    FROM firsts AS f ASOF LEFT JOIN firsts AS n ON n.video_id = f.video_id AND f.end_ms + 60000 <= n.begin_ms
), taken AS (
    SELECT *, 1::BIGINT AS slot_no FROM successors QUALIFY begin_ms = min(begin_ms) OVER (PARTITION BY video_id)
    UNION ALL
    SELECT s.*, slot_no + 1
    FROM taken AS t JOIN successors AS s ON s.video_id = t.video_id AND s.begin_ms = t.next_begin
)
SELECT video_id, slot_no, tag, begin_ms, end_ms FROM taken
