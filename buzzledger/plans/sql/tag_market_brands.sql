SELECT
    post_no,
    first(label ORDER BY priority, label, keyword) AS brand,
    first(keyword ORDER BY priority, label, keyword) AS keyword,
    count(DISTINCT label) AS brands_matched
FROM titled_posts
LEFT JOIN (SELECT * FROM brand_aliases WHERE profile = 'market') ON contains(title, keyword)
GROUP BY post_no
