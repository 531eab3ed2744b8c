-- Videos with an address that the player can't open.
SELECT DISTINCT video_id FROM original_video WHERE video_id IS NOT NULL AND original_url LIKE '%.ts'
