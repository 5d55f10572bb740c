WITH promoted AS (
    SELECT DISTINCT board, brand, local_day FROM mentions JOIN local_runs USING (run_id) WHERE NOT is_numbered
), observed AS (
    SELECT *, row_number() OVER (PARTITION BY board ORDER BY local_day) AS day_no
    FROM (SELECT board, local_day FROM promoted UNION SELECT board, local_day FROM dated_posts)
), stretches AS (
    SELECT board, brand, min(local_day) AS first_day, max(local_day) AS last_day, count(*) AS days
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY board, brand ORDER BY local_day) AS stretch
        FROM promoted
        JOIN observed USING (board, local_day)
    )
    GROUP BY board, brand, stretch
), beside AS (
    SELECT
        s.*,
        p.brand = s.brand AS is_own,
        p.local_day BETWEEN first_day AND last_day AS is_inside,
        p.brand IS NOT NULL AND other.brand IS NULL AS is_usual
    FROM stretches AS s
    LEFT JOIN dated_posts AS p ON p.board = s.board
    LEFT JOIN promoted AS other ON other.board = s.board AND other.brand = s.brand AND other.local_day = p.local_day
)
SELECT
    board,
    brand,
    first_day,
    last_day,
    days,
    count(*) FILTER (is_inside AND is_own) AS posts,
    posts / nullif(count(*) FILTER (is_inside), 0) AS share,
    count(*) FILTER (is_usual AND is_own) / nullif(count(*) FILTER (is_usual), 0) AS usual_share
FROM beside
GROUP BY board, brand, first_day, last_day, days
