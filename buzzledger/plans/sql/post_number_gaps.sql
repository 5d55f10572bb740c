SELECT
    board,
    lag(number) OVER (PARTITION BY board ORDER BY number) + 1 AS gap_start,
    number - 1 AS gap_end,
    number - gap_start AS missing
FROM (
    SELECT DISTINCT board, TRY_CAST(post_no AS BIGINT) AS number
    FROM listed
    JOIN crawl_runs USING (run_id)
    WHERE is_numbered AND length(post_no) <= 18
)
QUALIFY missing > 0
