WITH named AS (
    SELECT post_no, label, count(*) OVER (PARTITION BY label) AS posts
    FROM titled_posts
    JOIN brand_aliases ON profile = 'market' AND contains(title, keyword)
    GROUP BY post_no, label
)
SELECT
    a.label AS brand_a,
    b.label AS brand_b,
    count(*) AS together,
    a.posts AS posts_a,
    b.posts AS posts_b,
    count(*) * (SELECT count(*) FROM titled_posts) / (a.posts * b.posts) AS lift
FROM named AS a
JOIN named AS b ON a.post_no = b.post_no AND a.label < b.label
GROUP BY a.label, b.label, a.posts, b.posts
