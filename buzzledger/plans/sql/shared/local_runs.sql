-- The runs in the forum's local time.
SELECT *, run_ts + INTERVAL 9 HOUR AS local_ts, CAST(run_ts + INTERVAL 9 HOUR AS DATE) AS local_day
FROM crawl_runs
