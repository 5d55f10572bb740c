WITH aliases AS (SELECT DISTINCT label, keyword FROM brand_aliases WHERE profile = 'incremental' AND keyword <> '')
SELECT label, keyword, word, count(DISTINCT post_no) AS posts, starts_with(word, keyword) AS at_start
FROM title_words
JOIN aliases AS a ON contains(word, keyword)
WHERE NOT EXISTS (SELECT 1 FROM aliases AS own WHERE own.label = a.label AND own.keyword = word)
GROUP BY label, keyword, word
