-- The published cuts that each saved search finds.
-- uses: parse_stored_cuts
SELECT search_id, video_id, begin_ms, end_ms, min(cut_key) AS cut_key
FROM slot_searches AS s
JOIN parse_stored_cuts AS c ON list_has_all(tags, list_distinct(all_tags))
WHERE len(list_distinct(all_tags)) > 0 AND NOT list_has_any(tags, coalesce(none_tags, []))
    AND (s.category IS NULL OR c.category = s.category) AND (s.area IS NULL OR c.area = s.area)
    AND end_ms - begin_ms >= coalesce(min_length_ms, 0)
GROUP BY ALL
