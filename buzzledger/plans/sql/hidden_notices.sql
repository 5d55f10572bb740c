SELECT
    post_no,
    title,
    brand,
    count(*) AS sightings,
    min(run_id) AS first_run_id,
    max(run_id) AS last_run_id,
    CASE WHEN post_no IN (SELECT post_no FROM ledger_lines) THEN 'ledger' ELSE 'earlier_run' END AS hidden_by
FROM mentions
ANTI JOIN new_mentions USING (post_no, title)
WHERE post_no <> '' AND NOT is_numbered
GROUP BY post_no, title, brand
