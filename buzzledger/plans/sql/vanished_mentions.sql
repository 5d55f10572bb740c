SELECT post_number, brand, sentiment, last_run_id, next_run_id FROM vanished_posts
