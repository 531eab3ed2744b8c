-- Each video's published rows before and after fresh cuts replace them.
-- uses: stored_documents, todays_cuts
SELECT video_id,
    CASE WHEN fresh IS NULL THEN 'kept' WHEN published IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
    coalesce(published, 0) AS rows_before, coalesce(fresh, published) AS rows_after
FROM (SELECT video_id, count(*) AS published FROM stored_documents WHERE video_id IS NOT NULL GROUP BY video_id)
FULL JOIN (SELECT video_id, count(*) AS fresh FROM todays_cuts GROUP BY video_id) USING (video_id)
