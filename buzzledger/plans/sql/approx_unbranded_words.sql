SELECT word, count(*) AS occurrences
FROM title_words
LEFT JOIN title_brands USING (title)
WHERE brand IS NULL
GROUP BY word
QUALIFY 500 * occurrences >= sum(occurrences) OVER ()
