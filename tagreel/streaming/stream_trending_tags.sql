-- The ten most detected tags of the week that starts at each UTC midnight.
-- uses: sightings
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tag)::INT AS place, tag,
    count(*) AS detections
FROM (
    SELECT tag, to_timestamp((floor(epoch(detected_at) / 86400) - unnest(range(7))) * 86400) AS window_start
    FROM sightings
)
GROUP BY window_start, tag
QUALIFY place <= 10
