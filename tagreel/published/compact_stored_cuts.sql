-- One row per published cut, however many copies it has.
-- uses: stored_documents
SELECT video_id, string_time, coalesce(array_to_string(list_sort(list_distinct(tags)), '|'), '') AS tag_set,
    min(cut_key) AS cut_key, count(*) AS copies
FROM stored_documents
WHERE video_id IS NOT NULL
GROUP BY ALL
