-- One row per tag and published cut that shows it.
-- uses: stored_documents
SELECT DISTINCT ON (tag, video_id, string_time) tags[place] AS tag, video_id, string_time,
    CASE WHEN len(parents) = len(tags) THEN parents[place] END AS parent,
    CASE WHEN len(images) = len(tags) THEN images[place] END AS image
FROM (SELECT *, generate_subscripts(tags, 1) AS place FROM stored_documents WHERE string_time IS NOT NULL)
WHERE tag IS NOT NULL
ORDER BY tag, video_id, string_time, image NULLS LAST, parent NULLS LAST
