-- What the catalogue does to each video's published rows.
-- uses: stored_documents, playable_entries
WITH details AS (
    SELECT DISTINCT ON (video_id) *, true AS listed FROM playable_entries
    ORDER BY video_id, release_time IS NULL, video_name, category, classify, area, release_time
), compared AS (
    SELECT video_id, video_name, listed,
        (body ->> 'media_name') IS DISTINCT FROM video_name
        OR (body ->> 'string_drama_name') IS DISTINCT FROM category
        OR (body ->> 'string_drama_type_name') IS DISTINCT FROM classify
        OR (body ->> 'string_media_area_name') IS DISTINCT FROM area
        OR (body ->> 'string_media_release_date') IS DISTINCT FROM release_time AS differs
    FROM stored_documents LEFT JOIN details USING (video_id)
    WHERE video_id IS NOT NULL
)
SELECT video_id, count(*) FILTER (listed IS NULL) AS deleted, count(*) FILTER (listed AND differs) AS updated,
    count(*) FILTER (listed AND NOT differs) AS unchanged, video_name AS media_name
FROM compared
GROUP BY ALL
