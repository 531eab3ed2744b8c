-- Every sighting in a playable video, with the video's name.
-- uses: sightings, playable_entries
SELECT detector, video_id, video_name, class_id, tag, time_start, time_end, object_img, detected_at
FROM sightings JOIN (SELECT video_id, min(video_name) AS video_name FROM playable_entries GROUP BY ALL) USING (video_id)
