WITH classes AS (
    SELECT
        run_id,
        t.post_no,
        CASE
            WHEN t.post_no IS NULL THEN 'incomplete'
            WHEN t.post_no IN (SELECT post_no FROM ledger_lines) OR first_run_id < run_id THEN 'seen'
            WHEN reject_reason IS NOT NULL THEN 'rejected'
            WHEN brand IS NULL THEN 'unbranded'
            ELSE 'reported'
        END AS class
    FROM listed
    LEFT JOIN typed AS t USING (run_id, page_no, row_pos)
    LEFT JOIN title_brands AS b ON b.title = t.title
    LEFT JOIN (
        SELECT post_no, min(run_id) AS first_run_id FROM mentions WHERE post_no <> '' GROUP BY post_no
    ) AS f ON f.post_no = t.post_no
)
SELECT
    run_id,
    count(class) AS records,
    count(*) FILTER (class = 'incomplete') AS incomplete,
    count(*) FILTER (class = 'seen') AS seen,
    count(*) FILTER (class = 'rejected') AS rejected,
    count(*) FILTER (class = 'unbranded') AS unbranded,
    count(*) FILTER (class = 'reported') AS reported,
    count(nullif(post_no, '')) FILTER (class = 'reported')
    - count(DISTINCT nullif(post_no, '')) FILTER (class = 'reported') AS repeats
FROM (SELECT DISTINCT run_id FROM listing_records)
LEFT JOIN classes USING (run_id)
GROUP BY run_id
