WITH rules AS (
    SELECT 'brand' AS lexicon, priority, label, keyword FROM brand_aliases WHERE profile = 'incremental'
    UNION ALL
    SELECT 'sentiment', priority, label, keyword FROM sentiment_terms
), hits AS (
    SELECT DISTINCT
        lexicon,
        label,
        keyword,
        post_no,
        first(label) OVER (PARTITION BY lexicon, post_no ORDER BY priority, label) AS winner,
        count(DISTINCT keyword) OVER (PARTITION BY lexicon, post_no, label) AS keywords
    FROM titled_posts
    JOIN rules ON contains(title, keyword)
)
SELECT
    lexicon,
    label,
    keyword,
    count(post_no) AS matched,
    count(*) FILTER (label = winner) AS won,
    count(*) FILTER (label = winner AND keywords = 1) AS sole
FROM (SELECT DISTINCT lexicon, label, keyword FROM rules)
LEFT JOIN hits USING (lexicon, label, keyword)
GROUP BY lexicon, label, keyword
