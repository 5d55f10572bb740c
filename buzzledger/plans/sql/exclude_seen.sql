SELECT DISTINCT run_id, page_no, row_pos, post_no, title
FROM listing_records
WHERE post_no IS NOT NULL AND post_no NOT IN (SELECT post_no FROM ledger_lines)
