SELECT
    window_start,
    brand,
    count(DISTINCT post_no) AS posts,
    count(DISTINCT post_no) FILTER (sentiment = '부정') AS negative_posts,
    negative_posts / posts AS negative_share
FROM (SELECT *, local_day - unnest([0, 1, 2]) AS window_start FROM mentions JOIN local_runs USING (run_id))
WHERE is_numbered
GROUP BY window_start, brand
HAVING negative_posts >= 5 AND 4 * negative_posts >= posts
