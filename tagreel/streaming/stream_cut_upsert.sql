-- Once the stream has caught up, its table holds the cuts of all detections.
-- uses: todays_cuts
SELECT * FROM todays_cuts
