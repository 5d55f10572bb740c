-- The unreadable records whose id was not yet in the ledger when their run began.
SELECT *
FROM typed AS t
WHERE reject_reason IS NOT NULL
    AND post_no NOT IN (SELECT post_no FROM ledger_lines)
    AND NOT EXISTS (SELECT 1 FROM mentions AS m WHERE m.post_no = t.post_no AND m.post_no <> '' AND m.run_id < t.run_id)
