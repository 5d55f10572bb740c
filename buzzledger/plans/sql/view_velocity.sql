WITH readings AS (
    SELECT post_no, brand, views::HUGEINT AS views, epoch_us(run_ts) AS moment
    FROM mentions
    JOIN crawl_runs USING (run_id)
    WHERE is_numbered
    QUALIFY row_number() OVER (PARTITION BY post_no, run_ts ORDER BY run_id, page_no, row_pos) = 1
), rates AS (
    SELECT *, (views - lag(views) OVER by_time) / ((moment - lag(moment) OVER by_time) / 3600000000) AS rate
    FROM readings
    WINDOW by_time AS (PARTITION BY post_no ORDER BY moment)
)
SELECT
    post_no,
    arg_max(brand, moment) AS brand,
    count(rate) AS steps,
    count(*) FILTER (rate < 0) AS drops,
    max(rate) AS peak_per_hour,
    (last(views ORDER BY moment) - first(views ORDER BY moment))
    / ((max(moment) - min(moment)) / 3600000000) AS mean_per_hour
FROM rates
GROUP BY post_no
HAVING steps > 0
