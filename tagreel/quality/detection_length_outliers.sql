-- Findings far longer than their class's upper quartile.
-- uses: valid_detections
WITH findings AS (
    SELECT DISTINCT detector, video_id, class_id, time_start, time_end, time_end - time_start AS length_ms
    FROM valid_detections
), quartiles AS (
    SELECT detector, class_id,
        list(length_ms ORDER BY length_ms)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(length_ms ORDER BY length_ms)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM findings
    GROUP BY detector, class_id
    HAVING count(*) >= 20
)
SELECT findings.*, q3 + 3 * (q3 - q1) AS limit_ms
FROM findings JOIN quartiles USING (detector, class_id)
WHERE length_ms > limit_ms
