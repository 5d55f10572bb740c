-- The valid records that have a brand.
SELECT typed.*, brand, sentiment
FROM typed
JOIN title_brands USING (title)
JOIN title_sentiments USING (title)
WHERE reject_reason IS NULL AND brand IS NOT NULL
