-- What precedes the rows in each displayed brand's section, under the default template.
SELECT
    brand,
    '<h3>' || replace(replace(replace(replace(brand, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;')
    || '</h3><table border="1" style="border-collapse:collapse;font-family:sans-serif"><tr><th>글번호</th>'
    || '<th>제목</th><th>댓글수</th><th>조회수</th><th>감성</th><th>작성시간</th><th>링크</th></tr>' AS opening
FROM brand_display
