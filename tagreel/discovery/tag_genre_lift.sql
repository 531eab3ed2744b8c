-- How over-represented each tag is in each genre.
-- uses: sightings
WITH genres AS (
    SELECT video_id, lower(trim(piece, ' ')) AS genre
    FROM (SELECT video_id, unnest(string_split(classify, ',')) AS piece FROM original_video)
    WHERE genre <> ''
), triples AS (
    SELECT DISTINCT video_id, tag, genre FROM sightings JOIN genres USING (video_id)
)
SELECT *, videos * (SELECT count(DISTINCT video_id) FROM triples) / (tag_videos * genre_videos) AS lift
FROM (SELECT tag, genre, count(*) AS videos FROM triples GROUP BY ALL)
JOIN (SELECT tag, count(DISTINCT video_id) AS tag_videos FROM triples GROUP BY ALL) USING (tag)
JOIN (SELECT genre, count(DISTINCT video_id) AS genre_videos FROM triples GROUP BY ALL) USING (genre)
