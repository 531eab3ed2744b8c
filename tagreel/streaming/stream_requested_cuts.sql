-- One receipt per request.
-- uses: todays_cuts
SELECT DISTINCT request_id, video_id, CASE
    WHEN video_id IS NULL THEN 'no_id'
    WHEN (video_id IN (SELECT video_id FROM original_video)) IS NOT TRUE THEN 'unknown_video'
    WHEN video_id IN (SELECT video_id FROM unplayable_videos) THEN 'ts_video'
    WHEN n IS NULL THEN 'nothing_to_cut'
    ELSE 'done'
END AS status, coalesce(n, 0) AS cuts
FROM cut_requests LEFT JOIN (SELECT video_id, count(*) AS n FROM todays_cuts GROUP BY ALL) USING (video_id)
