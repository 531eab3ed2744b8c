-- Each video's five tags with the highest TF-IDF score.
-- uses: islands
WITH scored AS (
    SELECT *, tag_ms / sum(tag_ms) OVER (PARTITION BY video_id)
        * ln((SELECT count(DISTINCT video_id) FROM islands) / count(*) OVER (PARTITION BY tag)) AS score
    FROM (SELECT video_id, tag, sum(end_ms - begin_ms)::BIGINT AS tag_ms FROM islands GROUP BY ALL)
)
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY score DESC, tag)::INT AS place, tag, tag_ms, score
FROM scored
QUALIFY place <= 5
