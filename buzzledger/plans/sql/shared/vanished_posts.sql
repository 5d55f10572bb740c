-- The branded posts that their board's next run should have listed and did not.
WITH numbers AS (
    SELECT *, TRY_CAST(post_no AS BIGINT) AS post_number
    FROM listed
    JOIN crawl_runs USING (run_id)
    WHERE is_numbered AND length(post_no) <= 18
), successors AS (
    SELECT run_id AS last_run_id, lead(run_id) OVER (PARTITION BY board ORDER BY run_id) AS next_run_id
    FROM (SELECT DISTINCT board, run_id FROM numbers)
), pages_listed AS (
    SELECT run_id, min(post_number) AS low, max(post_number) AS high FROM numbers GROUP BY run_id, page_no
), labels AS (
    SELECT post_number, brand, sentiment
    FROM numbers
    JOIN mentions USING (run_id, page_no, row_pos)
    QUALIFY row_number() OVER (PARTITION BY post_number ORDER BY run_id DESC, page_no DESC, row_pos DESC) = 1
)
SELECT post_number, brand, sentiment, last_run_id, next_run_id
FROM (SELECT post_number, max(run_id) AS last_run_id FROM numbers GROUP BY post_number)
JOIN successors USING (last_run_id)
JOIN labels USING (post_number)
WHERE EXISTS (SELECT 1 FROM pages_listed WHERE run_id = next_run_id AND low < post_number AND post_number < high)
