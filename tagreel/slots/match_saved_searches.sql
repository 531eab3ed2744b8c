-- Each search's slots: neighbouring pieces that show all wanted tags and no unwanted one, joined up.
-- uses: playable_islands
WITH relevant AS (
    SELECT search_id, i.*
    FROM slot_searches AS s
    JOIN playable_islands AS i ON list_contains(list_concat(all_tags, none_tags), tag)
    WHERE EXISTS (
        SELECT 1 FROM original_video AS v
        WHERE v.video_id = i.video_id
            AND (s.category IS NULL OR v.category = s.category) AND (s.area IS NULL OR v.area = s.area)
    )
), pieces AS (
    SELECT *, lead(point) OVER (PARTITION BY search_id, video_id ORDER BY point) AS next_point
    FROM (SELECT DISTINCT search_id, video_id, unnest([begin_ms, end_ms]) AS point FROM relevant)
), shown AS (
    SELECT search_id, video_id, point, next_point, list(tag) AS tags
    FROM pieces JOIN relevant USING (search_id, video_id)
    WHERE begin_ms <= point AND next_point <= end_ms
    GROUP BY ALL
), matching AS (
    SELECT *, next_point - sum(next_point - point) OVER (PARTITION BY search_id, video_id ORDER BY point) AS skipped
    FROM shown JOIN slot_searches USING (search_id)
    WHERE len(list_distinct(all_tags)) > 0 AND list_has_all(tags, list_distinct(all_tags))
        AND NOT list_has_any(tags, coalesce(none_tags, []))
)
SELECT search_id, video_id, min(point) AS begin_ms, max(next_point) AS end_ms
FROM matching
GROUP BY search_id, video_id, min_length_ms, skipped
HAVING end_ms - begin_ms >= coalesce(min_length_ms, 0)
