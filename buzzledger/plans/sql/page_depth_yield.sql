WITH posts AS (
    SELECT board, min(page_no) AS best, unnest(range(1, 21))::INT AS depth
    FROM mentions
    JOIN crawl_runs USING (run_id)
    WHERE is_numbered
    GROUP BY board, post_no
)
SELECT
    board,
    depth,
    count(*) FILTER (best = depth) AS added,
    count(*) FILTER (best <= depth) AS found,
    found / count(*) AS coverage
FROM posts
GROUP BY board, depth
