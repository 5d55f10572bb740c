-- The mentions of displayed brands as they appear in a report.
SELECT
    *,
    CASE WHEN length(title) > 50 THEN left(title, 50) || '...' ELSE title END AS short_title,
    [
        replace(replace(replace(replace(cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')
        FOR cell IN [post_no, short_title, replies::VARCHAR, views::VARCHAR, sentiment, posted_text, link]
    ] AS cells,
    '<tr><td>' || array_to_string(cells[1:6], '</td><td>')
    || '</td><td><a href="' || cells[7] || '">바로가기</a></td></tr>' AS row_html
FROM mentions
JOIN brand_display USING (brand)
