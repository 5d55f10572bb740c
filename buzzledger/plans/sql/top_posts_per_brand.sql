SELECT
    brand,
    sentiment,
    (row_number() OVER (PARTITION BY brand, sentiment ORDER BY views DESC, replies DESC, post_no))::INT AS place,
    post_no, title, link, views, replies
FROM last_mentions
QUALIFY place <= 10
