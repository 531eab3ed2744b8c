-- The screen time that is left of each search after each of its conditions.
-- uses: playable_islands, match_saved_searches
WITH relevant AS (
    SELECT search_id, i.*
    FROM slot_searches JOIN playable_islands AS i ON list_contains(list_concat(all_tags, none_tags), tag)
), pieces AS (
    SELECT *, lead(point) OVER (PARTITION BY search_id, video_id ORDER BY point) AS next_point
    FROM (SELECT DISTINCT search_id, video_id, unnest([begin_ms, end_ms]) AS point FROM relevant)
), shown AS (
    SELECT search_id, video_id, point, next_point - point AS length, list(tag) AS tags
    FROM pieces JOIN relevant USING (search_id, video_id)
    WHERE begin_ms <= point AND next_point <= end_ms
    GROUP BY ALL
), together AS (
    SELECT search_id, length, NOT list_has_any(tags, coalesce(none_tags, [])) AS clear, EXISTS (
        SELECT 1 FROM original_video AS v
        WHERE v.video_id = shown.video_id
            AND (s.category IS NULL OR v.category = s.category) AND (s.area IS NULL OR v.area = s.area)
    ) AS listed
    FROM shown JOIN slot_searches AS s USING (search_id)
    WHERE len(list_distinct(all_tags)) > 0 AND list_has_all(tags, list_distinct(all_tags))
), times AS (
    SELECT search_id, sum(length) AS together_ms, sum(length) FILTER (clear) AS clear_ms,
        sum(length) FILTER (clear AND listed) AS listed_ms
    FROM together GROUP BY ALL
), matched AS (
    SELECT search_id, sum(end_ms - begin_ms) AS sellable_ms, count(*) AS slots FROM match_saved_searches GROUP BY ALL
), funnel AS (
    SELECT search_id, coalesce(together_ms, 0)::BIGINT AS together_ms, coalesce(clear_ms, 0)::BIGINT AS clear_ms,
        coalesce(listed_ms, 0)::BIGINT AS listed_ms, coalesce(sellable_ms, 0)::BIGINT AS sellable_ms,
        coalesce(slots, 0) AS slots
    FROM slot_searches LEFT JOIN times USING (search_id) LEFT JOIN matched USING (search_id)
)
SELECT *, CASE WHEN together_ms = 0 THEN 'wanted_tags' ELSE
    CASE greatest(together_ms - clear_ms, clear_ms - listed_ms, listed_ms - sellable_ms)
        WHEN 0 THEN NULL
        WHEN together_ms - clear_ms THEN 'unwanted_tags'
        WHEN clear_ms - listed_ms THEN 'category_or_area'
        ELSE 'min_length'
    END
END AS costliest
FROM funnel
