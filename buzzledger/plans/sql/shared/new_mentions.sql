-- The mentions that get reported when the runs are taken in order.
SELECT *
FROM mentions
WHERE post_no NOT IN (SELECT post_no FROM ledger_lines)
QUALIFY post_no = '' OR run_id = min(run_id) OVER (PARTITION BY post_no)
