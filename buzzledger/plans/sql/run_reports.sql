WITH sections AS (
    SELECT
        run_id,
        brand,
        display_rank,
        count(*) AS shown,
        opening || string_agg(row_html, '' ORDER BY page_no, row_pos) || '</table>' AS html
    FROM shown_mentions
    JOIN section_openings USING (brand)
    SEMI JOIN new_mentions USING (run_id, page_no, row_pos)
    GROUP BY run_id, brand, display_rank, opening
), bodies AS (
    SELECT
        run_id,
        sum(shown)::BIGINT AS shown,
        string_agg(brand, ',' ORDER BY display_rank, brand) AS brands,
        string_agg(html, '' ORDER BY display_rank, brand) AS body
    FROM sections
    GROUP BY run_id
)
SELECT
    run_id,
    strftime(local_ts, '%Y-%m-%d') AS report_date,
    strftime(local_ts, '%Y-%m-%d %H:%M KST 기준') AS as_of,
    coalesce(total, 0) AS mentions,
    coalesce(shown, 0) AS shown,
    coalesce(brands, '') AS brands,
    CASE WHEN total IS NULL THEN '<p>이번에 크롤링된 게시글이 없습니다.</p>' ELSE concat(
        '<h2>브랜드 언급 현황</h2><p>', as_of, '</p><p>여러 브랜드가 나온 글은 우선순위가 높은 쪽에만 실립니다.</p>', body
    ) END AS html
FROM local_runs
SEMI JOIN listing_records USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS total FROM new_mentions GROUP BY run_id) USING (run_id)
LEFT JOIN bodies USING (run_id)
