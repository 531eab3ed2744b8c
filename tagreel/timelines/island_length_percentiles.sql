-- Each tag's distribution of island lengths.
-- uses: islands
SELECT tag, count(*) AS islands, avg(length) AS mean_ms,
    list(length ORDER BY length)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(length ORDER BY length)[(90 * count(*) + 99) // 100] AS p90_ms,
    list(length ORDER BY length)[(99 * count(*) + 99) // 100] AS p99_ms,
    count(*) FILTER (length >= 15000) AS fit_15s, count(*) FILTER (length >= 30000) AS fit_30s
FROM (SELECT tag, end_ms - begin_ms AS length FROM islands)
GROUP BY tag
