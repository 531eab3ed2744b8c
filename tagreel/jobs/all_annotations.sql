-- Every combination of detection, dictionary row and catalogue row.
-- uses: all_detections
SELECT video_id, video_name AS media_name, time_start AS ad_seat_b_time, time_end AS ad_seat_e_time,
    category AS drama_name, classify AS drama_type_name, area AS media_area_name, release_time AS media_release_date,
    c.class1_name AS class2_name, class_type AS class_type_id, c.class2_name AS class3_name, object_img AS ad_seat_img
FROM all_detections
JOIN recognition_class AS c USING (class_id)
JOIN original_video USING (video_id)
