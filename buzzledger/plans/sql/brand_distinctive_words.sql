WITH uses AS (
    SELECT brand, unnest(list_distinct(regexp_extract_all(title, '[\pL\p{Nd}]+'))) AS word FROM first_mentions
), pairs AS (
    SELECT brand, word, count(*) AS posts, (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS all_posts
    FROM uses
    WHERE NOT EXISTS (SELECT 1 FROM brand_aliases WHERE profile = 'incremental' AND contains(word, keyword))
    GROUP BY brand, word
)
SELECT
    brand,
    (row_number() OVER (PARTITION BY brand ORDER BY posts / all_posts DESC, posts DESC, word))::INT AS place,
    word,
    posts,
    all_posts,
    posts / all_posts / share AS lift
FROM pairs
JOIN (SELECT brand, count(*) / sum(count(*)) OVER () AS share FROM first_mentions GROUP BY brand) USING (brand)
WHERE posts >= 3
QUALIFY place <= 20
