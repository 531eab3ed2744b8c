-- The published rows with their parsed body and video id, both null if the row is unreadable.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(doc) THEN doc END AS whole FROM stored_cuts
), identified AS (
    SELECT *, CASE WHEN json_type(whole, '$.string_vid') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(whole ->> 'string_vid' AS BIGINT) END AS video_id
    FROM parsed
)
SELECT cut_key, video_id, CASE WHEN video_id IS NOT NULL THEN whole END AS body,
    body ->> 'string_time' AS string_time,
    from_json(body -> 'string_class3_list', '["VARCHAR"]') AS tags,
    from_json(body -> 'string_class2_list', '["VARCHAR"]') AS parents,
    from_json(body -> 'string_class_img_list', '["VARCHAR"]') AS images
FROM identified
