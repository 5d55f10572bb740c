WITH readings AS (
    SELECT *, lag(views) OVER (PARTITION BY post_no ORDER BY run_id, page_no, row_pos) AS previous_views
    FROM mentions
    WHERE is_numbered
)
SELECT post_no, milestone, run_id, brand, sentiment, views, previous_views
FROM readings
JOIN (SELECT unnest([1000, 10000, 100000])::BIGINT AS milestone) ON views >= milestone
QUALIFY row_number() OVER (PARTITION BY post_no, milestone ORDER BY run_id, page_no, row_pos) = 1
