-- The sets of two to four tags that often start in the same minute of a video.
-- uses: sightings
WITH RECURSIVE contents AS (
    SELECT DISTINCT (video_id, time_start // 60000) AS basket, tag FROM sightings
), total AS (
    SELECT count(DISTINCT basket) AS n, greatest(5, n / 1000) AS enough FROM contents
), common AS (
    SELECT * FROM contents QUALIFY count(*) OVER (PARTITION BY tag) >= (SELECT enough FROM total)
), subsets AS (
    SELECT basket, [tag] AS tags FROM common
    UNION ALL
    SELECT basket, list_append(tags, tag) FROM subsets JOIN common USING (basket) WHERE tag > tags[-1] AND len(tags) < 4
)
SELECT array_to_string(tags, '|') AS tag_set, len(tags)::INT AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM subsets
WHERE len(tags) > 1
GROUP BY tags
HAVING count(*) >= (SELECT enough FROM total)
