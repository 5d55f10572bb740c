WITH records AS (
    SELECT DISTINCT run_id, 0::BIGINT AS record_no, '브랜드,글번호,제목,링크,작성시간,조회수,댓글수,감성' AS record
    FROM listing_records
    UNION ALL
    SELECT
        run_id,
        row_number() OVER (PARTITION BY run_id ORDER BY page_no, row_pos),
        array_to_string([
            CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"' ELSE field END
            FOR field IN [brand, post_no, title, link, posted_text, views::VARCHAR, replies::VARCHAR, sentiment]
        ], ',')
    FROM mentions
)
SELECT run_id, record_no, coalesce(strftime(local_ts, '%Y%m%d'), 'unknown') AS date_key, record
FROM records
LEFT JOIN local_runs USING (run_id)
