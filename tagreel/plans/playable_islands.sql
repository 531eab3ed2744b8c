-- The islands of videos that can be played.
-- uses: islands, playable_entries
SELECT video_id, tag, begin_ms, end_ms FROM islands SEMI JOIN playable_entries USING (video_id)
