WITH ids AS (
    SELECT post_no, false AS is_new FROM ledger_lines
    UNION ALL
    SELECT regexp_replace(post_no, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), true FROM mentions
), valued AS (
    SELECT
        post_no,
        bool_and(is_new) AS is_new,
        CAST(CASE WHEN regexp_full_match(post_no, '[0-9]+') THEN post_no ELSE '1000000000000' END AS BIGNUM) AS number
    FROM ids
    WHERE regexp_full_match(post_no, '[^\r\n]+')
    GROUP BY post_no
)
SELECT post_no, row_number() OVER (ORDER BY number, post_no) AS line_no, is_new
FROM valued
