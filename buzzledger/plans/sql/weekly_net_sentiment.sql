WITH weekly AS (
    SELECT
        brand,
        week_start,
        count(*) AS posts,
        count(*) FILTER (sentiment = '긍정') AS positive,
        count(*) FILTER (sentiment = '부정') AS negative,
        (positive - negative) / posts AS net
    FROM dated_posts
    GROUP BY brand, week_start
)
SELECT w.*, earlier.net AS previous_net, rank() OVER (PARTITION BY w.week_start ORDER BY w.net DESC) AS place
FROM weekly AS w
LEFT JOIN weekly AS earlier ON earlier.brand = w.brand AND earlier.week_start = w.week_start - 7
