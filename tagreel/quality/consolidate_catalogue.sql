-- One tidy record per video.
WITH entries AS (
    SELECT video_id, classify, original_url,
        nullif(trim(regexp_replace(COLUMNS('video_name|category|area|release_time'), '[ \t-\r]+', ' ', 'g'), ' '), ''),
        row_number() OVER (
            PARTITION BY video_id ORDER BY v.release_time IS NULL, v.video_name, v.category, classify, v.area, v.release_time
        ) AS entry_no
    FROM original_video AS v
    WHERE video_id IS NOT NULL
), videos AS (
    SELECT video_id, any_value(COLUMNS('video_name|category|area') ORDER BY entry_no),
        any_value(release_time ORDER BY entry_no) FILTER (regexp_matches(release_time, '^\d{4}')) AS released,
        flatten(list(string_split(lower(coalesce(classify, '')), ','))) AS pieces,
        count(*) FILTER (original_url LIKE '%.ts') = 0 AS playable, count(*) AS source_rows
    FROM entries
    GROUP BY video_id
)
SELECT video_id, video_name, lower(category) AS category, area,
    list_sort(list_distinct([nullif(trim(piece, ' '), '') FOR piece IN pieces])) AS genres,
    released[:4]::INTEGER AS release_year, try_strptime(released[:10], ['%Y-%m-%d', '%Y/%m/%d'])::DATE AS release_date,
    playable, source_rows
FROM videos
