SELECT run_id, page_no, row_pos, brand, post_no, title, link, posted_text, views, replies, sentiment
FROM new_mentions
