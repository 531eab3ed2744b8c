-- One row per published row and problem that it has.
-- uses: stored_documents
WITH measured AS (
    SELECT *, CASE WHEN regexp_full_match(string_time, '[0-9]+_[0-9]+')
        THEN split_part(string_time, '_', 2)::HUGEINT - split_part(string_time, '_', 1)::HUGEINT END AS length
    FROM stored_documents
    WHERE video_id IS NOT NULL
)
SELECT cut_key, video_id, string_time, 'unreadable' AS problem FROM stored_documents WHERE video_id IS NULL
UNION ALL
SELECT cut_key, video_id, string_time, 'bad_time' FROM measured
WHERE (length >= 1000 AND (body ->> 'string_time_long') = length::VARCHAR) IS NOT TRUE
UNION ALL
SELECT cut_key, video_id, string_time, 'uneven_lists' FROM measured
WHERE (len(tags) = len(parents) AND len(tags) = len(images)) IS NOT TRUE
UNION ALL
SELECT cut_key, video_id, string_time, 'list_reference' FROM measured
WHERE json_type(body, '$.string_frame_img_list') = 'OBJECT'
UNION ALL
SELECT cut_key, video_id, string_time, 'unknown_tag' FROM measured
WHERE EXISTS (SELECT 1 FROM (SELECT unnest(tags) AS tag) ANTI JOIN recognition_class ON tag = class2_name)
