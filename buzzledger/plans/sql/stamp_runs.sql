SELECT
    run_id,
    strftime(local_ts, '%Y%m%d') AS date_key,
    strftime(local_ts, '%Y-%m-%d') AS report_date,
    strftime(local_ts, '%Y-%m-%d %H:%M KST 기준') AS as_of,
    strftime(local_ts, '%Y-%m-%d %H:%M 기준') AS snapshot_as_of
FROM local_runs
