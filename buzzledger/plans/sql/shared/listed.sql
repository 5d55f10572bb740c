-- The records on pages 1 to 20, copies once.
SELECT DISTINCT *, regexp_full_match(post_no, '[0-9]+') AS is_numbered
FROM listing_records
WHERE page_no BETWEEN 1 AND 20
