SELECT
    run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY display_rank, brand, page_no, row_pos) AS row_no,
    brand, display_rank, post_no, short_title, replies, views, sentiment, posted_text, link
FROM shown_mentions
