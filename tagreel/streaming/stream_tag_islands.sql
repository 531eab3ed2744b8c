-- The islands once all detections have arrived.
-- uses: islands
SELECT video_id, tag, begin_ms, end_ms, detections, last_detected_at FROM islands
