SELECT
    run_id,
    count(post_no) AS mentions,
    count(DISTINCT nullif(post_no, '')) AS ids_added,
    CAST(
        (SELECT count(DISTINCT post_no) FROM ledger_lines) + sum(ids_added) OVER (ORDER BY run_id) AS BIGINT
    ) AS ledger_size
FROM (SELECT DISTINCT run_id FROM listing_records)
LEFT JOIN new_mentions USING (run_id)
GROUP BY run_id
