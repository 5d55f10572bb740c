WITH branded AS (
    SELECT *, snapshot_brand AS old_brand, [post_no, title, link, posted_text, views::TEXT, replies::TEXT] AS cells
    FROM typed
    JOIN title_brands USING (title)
    WHERE reject_reason IS NULL
), files AS (
    SELECT
        run_id,
        coalesce(list([brand] || cells ORDER BY page_no, row_pos) FILTER (brand IS NOT NULL), []) AS due,
        coalesce(list([old_brand] || cells ORDER BY page_no, row_pos) FILTER (old_brand IS NOT NULL), []) AS held
    FROM (SELECT DISTINCT run_id FROM listing_records)
    LEFT JOIN branded USING (run_id)
    GROUP BY run_id
)
SELECT
    run_id,
    coalesce(strftime(local_ts, '%Y%m%d'), 'unknown') AS date_key,
    len(due) AS mentions,
    len(held) AS records,
    [n FOR n IN generate_series(1, len(due) + 1) IF due[n] IS DISTINCT FROM held[n]][1] AS first_difference,
    if(due = held, 'sound', 'stale') AS finding
FROM files
LEFT JOIN local_runs USING (run_id)
