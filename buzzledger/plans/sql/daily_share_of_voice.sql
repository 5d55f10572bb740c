WITH grid AS (
    SELECT
        label AS brand,
        unnest((
            SELECT generate_series(min(local_day), max(local_day), INTERVAL 1 DAY) FROM dated_posts
        ))::DATE AS local_day
    FROM (SELECT DISTINCT label FROM brand_aliases WHERE profile = 'incremental')
)
SELECT
    g.brand,
    g.local_day,
    count(*) FILTER (p.brand = g.brand AND p.local_day = g.local_day) AS posts,
    posts / nullif(count(*) FILTER (p.local_day = g.local_day), 0) AS share,
    count(*) FILTER (p.brand = g.brand) AS posts_7d,
    posts_7d / nullif(count(p.brand), 0) AS share_7d
FROM grid AS g
LEFT JOIN dated_posts AS p ON p.local_day BETWEEN g.local_day - 6 AND g.local_day
GROUP BY g.brand, g.local_day
