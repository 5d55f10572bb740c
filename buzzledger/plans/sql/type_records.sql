SELECT run_id, page_no, row_pos, post_no, title, link, posted_text, views, replies, reject_reason
FROM typed
