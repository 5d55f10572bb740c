WITH daily AS (
    SELECT brand, local_day, count(*) AS posts, count(*) FILTER (sentiment = '부정') AS negative
    FROM dated_posts
    GROUP BY brand, local_day
), compared AS (
    SELECT *, (
        SELECT count(*) FROM dated_posts AS p
        WHERE p.brand = d.brand AND p.local_day BETWEEN d.local_day - 7 AND d.local_day - 1
    ) / 7 AS baseline
    FROM daily AS d
)
SELECT *, posts / nullif(baseline, 0) AS ratio
FROM compared
WHERE posts >= 5 AND posts > 2 * baseline AND local_day >= (SELECT min(local_day) + 7 FROM daily)
