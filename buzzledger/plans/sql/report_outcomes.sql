WITH shown AS (
    SELECT
        run_id,
        brand,
        strlen(row_html) AS size,
        strlen(opening || '</table>') AS frame,
        row_number() OVER (PARTITION BY run_id ORDER BY display_rank, brand, page_no, row_pos) AS row_no
    FROM shown_mentions
    JOIN section_openings USING (brand)
    SEMI JOIN new_mentions USING (run_id, page_no, row_pos)
), bodies AS (
    SELECT
        run_id,
        sum(total + frame) AS body,
        sum(frame) AS frames,
        max(longest) AS bare,
        max(longest + frame) AS framed
    FROM (SELECT run_id, frame, sum(size) AS total, max(size) AS longest FROM shown GROUP BY run_id, brand, frame)
    GROUP BY run_id
), runs AS (
    SELECT
        run_id,
        coalesce(unreadable, 0) AS rejects,
        coalesce(reported, 0) AS mentions,
        strlen(concat(
            '<h2>브랜드 언급 현황</h2><p>',
            coalesce(strftime(local_ts, '%Y-%m-%d %H:%M KST 기준'), 'unknown'),
            '</p><p>여러 브랜드가 나온 글은 우선순위가 높은 쪽에만 실립니다.</p>'
        )) AS head,
        if(reported > 0, head + coalesce(body, 0), strlen('<p>이번에 크롤링된 게시글이 없습니다.</p>'))::BIGINT AS report_bytes,
        16384 - head AS room,
        if(report_bytes > 16384, greatest((room - frames) // bare, room // framed, 1), NULL) AS part_rows
    FROM (SELECT DISTINCT run_id FROM listing_records)
    LEFT JOIN local_runs USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS unreadable FROM unseen_rejects GROUP BY run_id) USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS reported FROM new_mentions GROUP BY run_id) USING (run_id)
    LEFT JOIN bodies USING (run_id)
), parts AS (
    SELECT run_id, head + sum(section) AS part_bytes
    FROM (
        SELECT run_id, head, (row_no - 1) // part_rows AS part_no, frame + sum(size) AS section
        FROM shown
        JOIN runs USING (run_id)
        WHERE part_rows IS NOT NULL
        GROUP BY run_id, head, part_no, brand, frame
    )
    GROUP BY run_id, head, part_no
)
SELECT
    run_id,
    rejects,
    mentions,
    if(part_rows IS NULL, 'written', 'too_large') AS report,
    report_bytes,
    count(*) AS mails,
    coalesce(max(part_bytes), report_bytes)::BIGINT AS largest_mail_bytes
FROM runs
LEFT JOIN parts USING (run_id)
GROUP BY run_id, rejects, mentions, part_rows, report_bytes
