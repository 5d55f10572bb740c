WITH sets AS (
    SELECT run_id, board, list(DISTINCT post_no) AS ids
    FROM listed
    JOIN crawl_runs USING (run_id)
    WHERE is_numbered
    GROUP BY run_id, board
), neighbours AS (
    SELECT *, lag(run_id) OVER by_board AS previous_run_id, lag(ids) OVER by_board AS previous_ids
    FROM sets
    WINDOW by_board AS (PARTITION BY board ORDER BY run_id)
)
SELECT
    run_id,
    board,
    previous_run_id,
    len(ids) AS posts,
    CASE WHEN previous_run_id IS NOT NULL THEN len(list_intersect(ids, previous_ids)) END AS shared,
    shared / len(list_distinct(list_concat(ids, previous_ids))) AS jaccard,
    shared = 0 AS turned_over
FROM neighbours
