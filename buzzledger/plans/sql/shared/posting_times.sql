-- Each numbered post's local posting time.
WITH parts AS (
    SELECT
        *,
        TRY_CAST(posted_text[1:2] AS INT) AS a,
        TRY_CAST(posted_text[4:5] AS INT) AS b,
        local_day + to_hours(a) + to_minutes(b) AS clock_today,
        year(local_day) - CAST((a, b) > (month(local_day), day(local_day)) AS INT) AS latest_year
    FROM listed
    JOIN local_runs USING (run_id)
    WHERE is_numbered
), readings AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(posted_text, '\d\d:\d\d') AND a < 24 AND b < 60 THEN
            CASE WHEN clock_today > local_ts THEN clock_today - INTERVAL 1 DAY ELSE clock_today END
        END AS by_clock,
        TRY_CAST(CASE
            WHEN regexp_full_match(posted_text, '\d\d\.\d\d') THEN latest_year || '-' || replace(posted_text, '.', '-')
            WHEN regexp_full_match(posted_text, '\d\d\.\d\d\.\d\d') THEN '20' || replace(posted_text, '.', '-')
        END AS TIMESTAMP) AS by_date
    FROM parts
)
SELECT
    post_no,
    coalesce(
        any_value(by_clock ORDER BY run_id, page_no, row_pos), any_value(by_date ORDER BY run_id, page_no, row_pos)
    ) AS posted_local,
    CASE WHEN count(by_clock) > 0 THEN 'minute' WHEN count(by_date) > 0 THEN 'day' ELSE 'none' END AS grain
FROM readings
GROUP BY post_no
