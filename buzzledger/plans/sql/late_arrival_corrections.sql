SELECT
    post_no,
    first(run_id ORDER BY run_id, stored_at) AS due_run_id,
    first(run_id ORDER BY stored_at, run_id) AS reported_run_id,
    (epoch_us(first(stored_at ORDER BY run_id, stored_at)) - epoch_us(min(stored_at))) // 1000000 AS late_seconds
FROM mentions
WHERE post_no <> '' AND post_no NOT IN (SELECT post_no FROM ledger_lines)
GROUP BY post_no
HAVING due_run_id <> reported_run_id
