-- The brand of each listed title under the incremental and the snapshot aliases.
SELECT
    title,
    first(label ORDER BY priority, label) FILTER (profile = 'incremental') AS brand,
    first(label ORDER BY priority, label) FILTER (profile = 'snapshot') AS snapshot_brand
FROM (SELECT DISTINCT title FROM listing_records)
JOIN (SELECT * FROM brand_aliases WHERE profile IN ('incremental', 'snapshot')) ON contains(title, keyword)
GROUP BY title
