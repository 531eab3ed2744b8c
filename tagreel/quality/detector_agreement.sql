-- The time that two detectors both, and either, cover with one tag.
-- uses: sightings
WITH reporters AS (
    SELECT DISTINCT video_id, tag, detector FROM sightings
), pairs AS (
    SELECT video_id, tag, a.detector AS detector_a, b.detector AS detector_b
    FROM reporters AS a JOIN reporters AS b USING (video_id, tag)
    WHERE a.detector < b.detector
), steps AS (
    SELECT pairs.*, detector, unnest([time_start, time_end]) AS point, unnest([1, -1]) AS step
    FROM pairs JOIN sightings USING (video_id, tag)
), pieces AS (
    SELECT *, lead(point) OVER so_far - point AS length,
        sum(step) FILTER (detector = detector_a) OVER so_far > 0 AS in_a,
        sum(step) FILTER (detector = detector_b) OVER so_far > 0 AS in_b
    FROM steps
    WINDOW so_far AS (PARTITION BY video_id, tag, detector_a, detector_b ORDER BY point)
)
SELECT tag, detector_a, detector_b, count(DISTINCT video_id) AS videos,
    coalesce(sum(length) FILTER (in_a AND in_b), 0)::BIGINT AS both_ms,
    coalesce(sum(length) FILTER (in_a OR in_b), 0)::BIGINT AS either_ms,
    both_ms / nullif(either_ms, 0) AS agreement
FROM pieces
GROUP BY tag, detector_a, detector_b
