-- Every occurrence of a word in a post's first title.
SELECT post_no, title, unnest(regexp_extract_all(title, '[\pL\p{Nd}]+')) AS word
FROM titled_posts
