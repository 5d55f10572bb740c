-- The id on each non-blank line of the starting ledger.
SELECT post_no
FROM (
    SELECT regexp_replace(line, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS post_no
    FROM seen_lines
)
WHERE post_no <> ''
