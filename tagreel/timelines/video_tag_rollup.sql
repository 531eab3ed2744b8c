-- One summary row per video and tag.
-- uses: sightings
SELECT video_id, tag, count(*) AS detections, count(DISTINCT (time_start, time_end)) AS intervals,
    string_agg(DISTINCT detector, ',' ORDER BY detector) AS detectors,
    min(time_start) AS first_ms, max(time_end) AS last_ms,
    first(object_img ORDER BY time_end - time_start DESC, time_start, object_img) FILTER (object_img <> '') AS cover_img
FROM sightings
GROUP BY ALL
