-- First mentions by registered runs, with their day and week.
SELECT *, CAST(date_trunc('week', local_day) AS DATE) AS week_start
FROM first_mentions
JOIN local_runs USING (run_id)
