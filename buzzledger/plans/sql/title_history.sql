WITH starts AS (
    SELECT *
    FROM (
        SELECT post_no, run_id, first(title ORDER BY page_no, row_pos) AS title
        FROM listed
        WHERE is_numbered AND title IS NOT NULL
        GROUP BY post_no, run_id
    )
    QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY post_no ORDER BY run_id)
)
SELECT
    post_no,
    row_number() OVER by_run AS version,
    title,
    run_id AS from_run_id,
    lead(run_id) OVER by_run AS to_run_id,
    brand,
    version > 1 AND brand IS DISTINCT FROM lag(brand) OVER by_run AS brand_changed
FROM starts
LEFT JOIN title_brands USING (title)
WINDOW by_run AS (PARTITION BY post_no ORDER BY run_id)
