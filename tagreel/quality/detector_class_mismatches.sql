-- The classes whose type is neither that of the detector that reports them nor a custom one.
-- uses: valid_detections
SELECT detector, class_id, class_type,
    CASE
        WHEN class_type IS NULL THEN 'no_type'
        WHEN class_type IN ('1', '2', '3', '4') THEN 'other_detector'
        ELSE 'misspelled_type'
    END AS problem,
    count(*) AS detections, count(DISTINCT video_id) AS videos
FROM valid_detections
JOIN (SELECT DISTINCT class_id, class_type FROM recognition_class) USING (class_id)
JOIN (VALUES ('1', 'face'), ('2', 'object'), ('3', 'scene'), ('4', 'behavior')) AS types(own_type, detector)
    USING (detector)
WHERE class_type IS NULL OR (class_type <> own_type AND regexp_full_match(class_type, '\s*0*[1-4]\s*'))
GROUP BY ALL
