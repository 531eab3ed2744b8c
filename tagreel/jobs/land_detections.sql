-- The rows read and landed per detector and UTC day.
-- uses: all_detections
SELECT detector, make_timestamp(epoch_us(detected_at))::DATE AS detected_day, sum(copies)::BIGINT AS rows_read,
    count(*) AS rows_landed, count(DISTINCT video_id) AS videos, count(object_img) AS with_image
FROM (SELECT *, count(*) AS copies FROM all_detections GROUP BY ALL)
GROUP BY ALL
