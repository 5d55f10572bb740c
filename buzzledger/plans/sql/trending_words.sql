WITH uses AS (
    SELECT brand, week_start, unnest(list_distinct(regexp_extract_all(title, '[\pL\p{Nd}]+'))) AS word FROM dated_posts
), counts AS (
    SELECT brand, week_start, word, count(*) AS posts
    FROM uses
    WHERE NOT EXISTS (SELECT 1 FROM brand_aliases WHERE profile = 'incremental' AND contains(word, keyword))
    GROUP BY brand, week_start, word
), compared AS (
    SELECT c.*, coalesce(p.posts, 0) AS previous_posts
    FROM counts AS c
    LEFT JOIN counts AS p ON p.brand = c.brand AND p.word = c.word AND p.week_start = c.week_start - 7
)
SELECT
    brand,
    week_start,
    (row_number() OVER (PARTITION BY brand, week_start ORDER BY posts - previous_posts DESC, word))::INT AS place,
    word, posts, previous_posts
FROM compared
WHERE posts >= 3 AND posts > previous_posts AND week_start > (SELECT min(week_start) FROM dated_posts)
QUALIFY place <= 5
