-- The members of every exported document.
-- uses: cut_per_tag
SELECT video_id AS string_vid, tag, begin_ms || '_' || end_ms AS string_time,
    (end_ms - begin_ms)::VARCHAR AS string_time_long, video_name AS media_name, category AS string_drama_name,
    classify AS string_drama_type_name, area AS string_media_area_name, release_time AS string_media_release_date,
    [tag] AS string_class3_list, [class1_name] AS string_class2_list,
    [object_img] AS string_class_img_list, [object_img] AS string_frame_img_list,
    CASE WHEN object_img IS NULL THEN MAP {} ELSE MAP {tag: object_img} END AS string_class3_to_img
FROM cut_per_tag
