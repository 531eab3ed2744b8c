-- The readable documents as typed rows.
-- uses: stored_documents
SELECT cut_key, video_id, body ->> 'media_name' AS video_name, body ->> 'string_drama_name' AS category,
    body ->> 'string_drama_type_name' AS classify, body ->> 'string_media_area_name' AS area,
    body ->> 'string_media_release_date' AS release_time,
    CASE WHEN regexp_full_match(string_time, '[0-9]+_[0-9]+')
        THEN split_part(string_time, '_', 1)::BIGINT END AS begin_ms,
    CASE WHEN regexp_full_match(string_time, '[0-9]+_[0-9]+')
        THEN split_part(string_time, '_', 2)::BIGINT END AS end_ms,
    tags, parents, images,
    CASE WHEN (body ->> '$.string_frame_img_list."$ref"') = '$.string_class_img_list' THEN images
        ELSE from_json(body -> 'string_frame_img_list', '["VARCHAR"]') END AS frame_images
FROM stored_documents
WHERE video_id IS NOT NULL
