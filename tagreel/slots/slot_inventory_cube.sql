-- Playable islands by category, area and release year, with every subtotal.
-- uses: playable_islands
WITH facets AS (
    SELECT DISTINCT ON (video_id) video_id, category, area,
        CASE WHEN regexp_matches(release_time, '^[0-9]{4}') THEN left(release_time, 4)::INT END AS release_year
    FROM original_video
    ORDER BY video_id, category, area, release_time
)
SELECT grouping(category, area, release_year)::INT AS rolled_up, category, area, release_year, count(*) AS islands,
    sum(end_ms - begin_ms)::BIGINT AS total_ms, count(DISTINCT video_id) AS videos, count(DISTINCT tag) AS tags
FROM playable_islands JOIN facets USING (video_id)
GROUP BY CUBE (category, area, release_year)
HAVING count(*) > 0
