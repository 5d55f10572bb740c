SELECT post_no, posted_local, grain
FROM posting_times
