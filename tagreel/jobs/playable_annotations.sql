-- The annotations without custom classes and unplayable videos.
-- uses: all_annotations, unplayable_videos
SELECT * FROM all_annotations ANTI JOIN unplayable_videos USING (video_id) WHERE class_type_id IN ('1', '2', '3', '4')
