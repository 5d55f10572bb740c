SELECT
    post_no,
    min(run_id) OVER (PARTITION BY post_no) AS first_run_id,
    run_id AS last_run_id,
    title,
    link,
    views,
    replies,
    max(views) OVER (PARTITION BY post_no) AS max_views,
    brand,
    sentiment
FROM typed
JOIN title_sentiments USING (title)
LEFT JOIN title_brands USING (title)
WHERE is_numbered AND reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY post_no ORDER BY run_id DESC, page_no DESC, row_pos DESC) = 1
