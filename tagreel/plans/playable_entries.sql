-- The catalogue rows of all other videos.
-- uses: unplayable_videos
SELECT * FROM original_video ANTI JOIN unplayable_videos USING (video_id) WHERE video_id IS NOT NULL
