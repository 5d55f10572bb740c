WITH lags AS (
    SELECT board, floor((epoch_us(local_ts) - epoch_us(posted_local)) / 60000000)::BIGINT AS waited
    FROM dated_posts
    JOIN posting_times USING (post_no)
    WHERE grain = 'minute'
)
SELECT
    board,
    count(*) AS posts,
    avg(waited) AS mean_minutes,
    list(waited ORDER BY waited)[(posts * 5 + 9) // 10] AS p50_minutes,
    list(waited ORDER BY waited)[(posts * 9 + 9) // 10] AS p90_minutes,
    max(waited) AS max_minutes
FROM lags
GROUP BY board
