-- The positions at which a video's islands begin or end.
-- uses: islands
WITH points AS (
    SELECT video_id, point_ms, count(*) FILTER (opens) AS opened, count(*) FILTER (NOT opens) AS closed
    FROM (SELECT video_id, unnest([begin_ms, end_ms]) AS point_ms, unnest([true, false]) AS opens FROM islands)
    GROUP BY ALL
)
SELECT *, (sum(opened - closed) OVER so_far)::BIGINT AS active, lead(point_ms) OVER so_far AS next_ms
FROM points
WINDOW so_far AS (PARTITION BY video_id ORDER BY point_ms)
