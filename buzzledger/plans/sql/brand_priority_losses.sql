WITH named AS (
    SELECT DISTINCT post_no, label AS loser, first(label) OVER (PARTITION BY post_no ORDER BY priority, label) AS winner
    FROM titled_posts
    JOIN brand_aliases ON profile = 'incremental' AND contains(title, keyword)
)
SELECT winner, loser, count(*) AS posts, loser_posts, posts / loser_posts AS lost_share
FROM named
JOIN (SELECT loser, count(*) AS loser_posts FROM named GROUP BY loser) USING (loser)
WHERE winner <> loser
GROUP BY winner, loser, loser_posts
