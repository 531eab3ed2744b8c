-- The cuts of the videos that callers asked for.
-- uses: todays_cuts
SELECT * FROM todays_cuts
JOIN (SELECT video_id, min(request_id) AS request_id FROM cut_requests GROUP BY video_id) USING (video_id)
