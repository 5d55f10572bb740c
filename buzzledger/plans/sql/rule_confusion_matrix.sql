WITH verdicts AS (
    SELECT 'brand' AS task, true_brand AS actual, coalesce(first(label ORDER BY priority, label), 'none') AS predicted
    FROM title_reviews
    LEFT JOIN (SELECT * FROM brand_aliases WHERE profile = 'incremental') ON contains(title, keyword)
    WHERE title IS NOT NULL
    GROUP BY review_id, true_brand
    UNION ALL
    SELECT 'sentiment', true_sentiment, coalesce(first(label ORDER BY priority, label), '중립')
    FROM title_reviews
    LEFT JOIN sentiment_terms ON contains(title, keyword)
    WHERE title IS NOT NULL
    GROUP BY review_id, true_sentiment
)
SELECT
    task,
    actual,
    predicted,
    count(*) AS reviews,
    reviews / sum(reviews) OVER (PARTITION BY task, actual) AS share_of_actual,
    reviews / sum(reviews) OVER (PARTITION BY task, predicted) AS share_of_predicted
FROM verdicts
WHERE actual IS NOT NULL
GROUP BY task, actual, predicted
