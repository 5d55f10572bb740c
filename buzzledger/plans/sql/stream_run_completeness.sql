SELECT
    run_id,
    count(DISTINCT page_no) AS pages,
    CASE WHEN run_ts IS NOT NULL THEN
        count(DISTINCT page_no) FILTER (stored_at <= run_ts + INTERVAL 1 HOUR)
    END AS on_time,
    max(stored_at) AS last_stored_at,
    CASE
        WHEN run_ts IS NULL THEN 'unregistered'
        WHEN count(DISTINCT page_no) < 20 THEN 'incomplete'
        WHEN on_time < 20 THEN 'late'
        ELSE 'complete'
    END AS status
FROM (SELECT DISTINCT run_id FROM listing_pages)
LEFT JOIN (SELECT run_id, page_no, stored_at FROM listing_pages WHERE page_no BETWEEN 1 AND 20) USING (run_id)
LEFT JOIN crawl_runs USING (run_id)
GROUP BY run_id, run_ts
