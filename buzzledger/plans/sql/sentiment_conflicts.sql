WITH places AS (
    SELECT post_no, brand, title, label, keyword, unnest(range(1, length(title) + 1)) AS start
    FROM first_mentions
    JOIN sentiment_terms ON keyword <> '' AND contains(title, keyword)
), occurrences AS (
    SELECT *, start + length(keyword) AS stop FROM places WHERE substring(title, start, length(keyword)) = keyword
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM occurrences AS n
        WHERE n.post_no = p.post_no AND n.label = '부정' AND n.start <= p.start AND p.stop <= n.stop
    ) AS is_covered
    FROM occurrences AS p
)
SELECT
    post_no,
    brand,
    count(DISTINCT keyword) FILTER (label = '긍정') AS positive_terms,
    count(DISTINCT keyword) FILTER (label = '부정') AS negative_terms,
    bool_and(is_covered) FILTER (label = '긍정') AS only_embedded
FROM judged
GROUP BY post_no, brand
HAVING positive_terms > 0 AND negative_terms > 0
