-- One cut per appearance of a tag, with its document.
-- uses: cuts_then_and_now
SELECT * EXCLUDE (run), '{' || concat_ws(',',
    '"string_vid":' || video_id,
    '"media_name":' || to_json(video_name),
    '"string_drama_name":' || to_json(category),
    '"string_drama_type_name":' || to_json(classify),
    '"string_media_area_name":' || to_json(area),
    '"string_media_release_date":' || to_json(release_time),
    '"string_time":' || to_json(begin_ms || '_' || end_ms),
    '"string_time_long":' || to_json((end_ms - begin_ms)::VARCHAR),
    '"string_class3_list":' || to_json([tag]),
    '"string_class2_list":' || to_json([class1_name]),
    '"string_class_img_list":' || to_json([object_img]),
    '"string_class3_to_img":' || CASE WHEN object_img IS NULL THEN '{}' ELSE json_object(tag, object_img) END,
    '"string_frame_img_list":' || to_json([object_img])
) || '}' AS doc
FROM cuts_then_and_now
WHERE run = 'today'
