-- The sentiment of each listed title.
SELECT title, coalesce(first(label ORDER BY priority, label), '중립') AS sentiment
FROM (SELECT DISTINCT title FROM listing_records)
LEFT JOIN sentiment_terms ON contains(title, keyword)
GROUP BY title
