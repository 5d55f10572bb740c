WITH listed_ids AS (
    SELECT
        post_no IN (SELECT post_no FROM ledger_lines) AS is_starting,
        min(run_id) AS reporting_run_id,
        min(run_id) FILTER (board IS NOT NULL) AS first_dated_run_id,
        max(local_day) AS last_day,
        unnest([1, 2, 3, 7, 14, 28]) AS retention_days
    FROM mentions
    LEFT JOIN local_runs USING (run_id)
    WHERE post_no <> ''
    GROUP BY post_no
)
SELECT
    board,
    retention_days,
    count(*) FILTER (NOT is_starting) AS reported,
    count(*) FILTER (NOT is_starting AND run_id IS DISTINCT FROM reporting_run_id) AS undated,
    count(*) FILTER (NOT is_starting AND last_day > local_day + retention_days) AS repeated,
    count(*) FILTER (is_starting) AS starting_listed,
    count(*) FILTER (is_starting AND last_day > (SELECT min(local_day) FROM local_runs) + retention_days)
        AS starting_repeated,
    (repeated + starting_repeated) / (reported + starting_listed) AS repeated_share
FROM listed_ids
LEFT JOIN local_runs ON run_id = first_dated_run_id
GROUP BY board, retention_days
