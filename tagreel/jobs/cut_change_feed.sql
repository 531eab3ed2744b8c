-- The differences between the earlier run's cuts and today's.
-- uses: cuts_then_and_now
SELECT cut_key,
    CASE WHEN o.run IS NULL THEN 'insert' WHEN n.run IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    coalesce(n.video_id, o.video_id) AS video_id, coalesce(n.tag, o.tag) AS tag,
    coalesce(n.begin_ms, o.begin_ms) AS begin_ms,
    o.end_ms AS old_end_ms, n.end_ms AS new_end_ms, o.object_img AS old_img, n.object_img AS new_img
FROM (SELECT * FROM cuts_then_and_now WHERE run = 'earlier') AS o
FULL JOIN (SELECT * FROM cuts_then_and_now WHERE run = 'today') AS n USING (cut_key)
WHERE o.end_ms IS DISTINCT FROM n.end_ms
    OR o.class1_name IS DISTINCT FROM n.class1_name
    OR o.object_img IS DISTINCT FROM n.object_img
