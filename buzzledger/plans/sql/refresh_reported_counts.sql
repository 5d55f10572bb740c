WITH reported AS (
    SELECT * FROM new_mentions
    WHERE is_numbered
    QUALIFY row_number() OVER (PARTITION BY post_no ORDER BY page_no, row_pos) = 1
), latest AS (
    SELECT * FROM typed
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY post_no ORDER BY run_id DESC, page_no DESC, row_pos DESC) = 1
)
SELECT
    post_no,
    reported.brand,
    reported.run_id AS reported_run_id,
    reported.views AS reported_views,
    reported.replies AS reported_replies,
    latest.run_id AS latest_run_id,
    latest.views AS latest_views,
    latest.replies AS latest_replies,
    TRY_CAST(latest.views::HUGEINT - reported.views AS BIGINT) AS views_gained
FROM reported
JOIN latest USING (post_no)
