-- The first mention of each numbered post.
SELECT *
FROM mentions
WHERE is_numbered
QUALIFY row_number() OVER (PARTITION BY post_no ORDER BY run_id, page_no, row_pos) = 1
