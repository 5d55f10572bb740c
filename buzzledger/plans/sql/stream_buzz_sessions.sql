WITH marked AS (
    SELECT *, run_ts > lag(run_ts) OVER (PARTITION BY board, brand ORDER BY run_ts) + INTERVAL 36 HOUR AS is_start
    FROM mentions
    JOIN crawl_runs USING (run_id)
    WHERE is_numbered AND sentiment = '부정'
)
SELECT
    board,
    brand,
    min(run_ts) AS first_ts,
    max(run_ts) AS last_ts,
    count(*) AS sightings,
    count(DISTINCT post_no) AS posts,
    max(views) AS max_views
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY board, brand ORDER BY run_ts) AS episode FROM marked)
GROUP BY board, brand, episode
