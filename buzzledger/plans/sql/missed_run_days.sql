WITH calendar AS (
    SELECT
        board,
        unnest(
            generate_series(min(local_day), (SELECT max(local_day) FROM local_runs), INTERVAL 1 DAY)
        )::DATE AS local_day
    FROM local_runs
    GROUP BY board
), missed AS (
    SELECT *, local_day - (row_number() OVER (PARTITION BY board ORDER BY local_day))::INT AS stretch
    FROM calendar
    ANTI JOIN local_runs USING (board, local_day)
)
SELECT board, min(local_day) AS first_missed, max(local_day) AS last_missed, count(*) AS missed_days
FROM missed
GROUP BY board, stretch
