SELECT
    run_id,
    page_no,
    row_pos,
    post_no,
    snapshot_brand AS old_brand,
    brand AS new_brand,
    CASE WHEN old_brand IS NULL THEN 'insert' WHEN new_brand IS NULL THEN 'delete' ELSE 'update' END AS change
FROM typed
JOIN title_brands USING (title)
WHERE reject_reason IS NULL AND snapshot_brand IS DISTINCT FROM brand
