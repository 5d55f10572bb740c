SELECT
    grouping(p.board, p.brand, p.sentiment)::INT AS rolled_up,
    coalesce(p.board, '*') AS board,
    coalesce(p.brand, '*') AS brand,
    coalesce(p.sentiment, '*') AS sentiment,
    count(*) AS posts,
    TRY_CAST(sum(p.views) AS BIGINT) AS views,
    TRY_CAST(sum(p.replies) AS BIGINT) AS replies,
    1000 * sum(p.replies) / nullif(sum(p.views), 0) AS replies_per_1000_views
FROM (SELECT * FROM last_mentions JOIN crawl_runs USING (run_id)) AS p
GROUP BY CUBE (p.board, p.brand, p.sentiment)
HAVING count(*) > 0
