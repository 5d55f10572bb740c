WITH RECURSIVE uses AS (
    SELECT DISTINCT post_no, nullif(regexp_extract(href, '^[^?#]*'), '') AS address FROM listed WHERE is_numbered
), reachable AS (
    SELECT DISTINCT post_no, post_no AS other FROM uses
    UNION
    SELECT reachable.post_no, far.post_no
    FROM reachable
    JOIN uses AS near ON near.post_no = reachable.other
    JOIN uses AS far ON far.address = near.address
)
SELECT post_no, min(other) AS identity_no, count(*) AS members
FROM reachable
GROUP BY post_no
