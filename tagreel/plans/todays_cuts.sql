-- The per-tag cuts of all detections, without details and documents.
-- uses: cuts_then_and_now
SELECT cut_key, video_id, tag, begin_ms, end_ms, class1_name, object_img FROM cuts_then_and_now WHERE run = 'today'
