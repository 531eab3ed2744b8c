-- Today's cuts, marked if their video has detections from after the earlier run.
-- uses: todays_cuts
SELECT *, EXISTS (
    SELECT 1 FROM all_detections AS d
    WHERE d.video_id = c.video_id AND detected_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
) AS recut
FROM todays_cuts AS c
