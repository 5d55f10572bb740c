-- Each numbered post with its first title.
SELECT post_no, first(title ORDER BY run_id, page_no, row_pos) AS title
FROM listed
WHERE is_numbered AND title IS NOT NULL
GROUP BY post_no
