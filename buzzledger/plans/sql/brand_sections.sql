SELECT
    run_id,
    brand,
    display_rank,
    count(*) AS mentions,
    string_agg(row_html, '' ORDER BY page_no, row_pos) AS rows_html,
    opening || rows_html || '</table>' AS html
FROM shown_mentions
JOIN section_openings USING (brand)
GROUP BY run_id, brand, display_rank, opening
