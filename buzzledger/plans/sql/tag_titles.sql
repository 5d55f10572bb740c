SELECT title, count(DISTINCT (run_id, page_no, row_pos)) AS sightings, brand, sentiment
FROM listing_records
JOIN title_sentiments USING (title)
LEFT JOIN title_brands USING (title)
GROUP BY title, brand, sentiment
