SELECT run_id, page_no, row_pos, post_no, href, views_text, replies_text, reject_reason
FROM unseen_rejects
