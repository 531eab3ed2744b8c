-- The fields that the published documents would create in a search index.
-- uses: stored_documents
WITH fields AS (
    SELECT video_id, unnest(list_distinct(list_concat(
        json_keys(body),
        ['string_class3_to_img.' || tag FOR tag IN json_keys(body, '$.string_class3_to_img')]
    ))) AS field_name
    FROM stored_documents
)
SELECT field_name, count(*) AS documents, count(DISTINCT video_id) AS videos,
    row_number() OVER (ORDER BY count(*) DESC, field_name) AS field_no, field_no > 5000 AS over_limit
FROM fields
GROUP BY field_name
