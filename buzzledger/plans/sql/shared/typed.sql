-- The complete records with their link, counts and reason for rejection.
SELECT
    *,
    'https://forum.example.com' || href AS link,
    TRY_CAST(regexp_extract(
        replace(views_text, ',', ''), '^[\t-\r\x1c-\x1f\x85\pZ]*([+-]?[0-9]+)[\t-\r\x1c-\x1f\x85\pZ]*$', 1
    ) AS BIGINT) AS views,
    CASE WHEN replies_text IS NULL THEN 0 ELSE TRY_CAST(regexp_extract(
        replies_text, '^[\t-\r\x1c-\x1f\x85\pZ]*([+-]?[0-9]+)[\t-\r\x1c-\x1f\x85\pZ]*$', 1
    ) AS BIGINT) END AS replies,
    CASE
        WHEN href IS NULL THEN 'missing_href'
        WHEN views IS NULL THEN 'bad_views'
        WHEN replies IS NULL THEN 'bad_replies'
    END AS reject_reason
FROM listed
WHERE post_no IS NOT NULL AND title IS NOT NULL AND posted_text IS NOT NULL AND views_text IS NOT NULL
