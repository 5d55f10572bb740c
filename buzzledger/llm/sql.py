"""Reference implementations of selected corpus queries in plain DuckDB SQL, used by tests to cross-check results."""

REPETITION_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), ahead AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM words
), grams AS (
    SELECT row_no, place, n, count(*) OVER same AS occurrences, place > min(place) OVER same AS was_seen
    FROM (SELECT *, unnest([3, 5, 7, 10]) AS n FROM ahead)
    WHERE len(next_words) >= n
    WINDOW same AS (PARTITION BY row_no, array_to_string(next_words[1:n], ' '))
), covered AS (
    SELECT row_no, n, inside AS place, bool_or(was_seen) AS was_seen
    FROM (SELECT *, unnest(range(place, place + n)) AS inside FROM grams WHERE occurrences > 1)
    GROUP BY row_no, n, inside
), repeats AS (
    SELECT row_no, count(*) FILTER (n = 3) AS repeat_words,
           sum(length(word)) FILTER (was_seen AND n = 3) AS chars_3,
           sum(length(word)) FILTER (was_seen AND n = 5) AS chars_5,
           sum(length(word)) FILTER (was_seen AND n = 7) AS chars_7,
           sum(length(word)) FILTER (was_seen AND n = 10) AS chars_10
    FROM covered JOIN words USING (row_no, place)
    GROUP BY row_no
), lines AS (
    SELECT row_no, sum(later) AS dup_lines, sum(later * chars) AS line_chars
    FROM (
        SELECT row_no, count(*) - 1 AS later, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
        FROM (SELECT row_no, unnest(string_split(body, chr(10))) AS line FROM texts)
        GROUP BY row_no, line
    )
    WHERE chars > 0
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(dup_lines, 0)::BIGINT AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           coalesce(line_chars / word_chars, 0) AS dup_line_coverage,
           coalesce(chars_3 / word_chars, 0) AS dup_3gram_coverage,
           coalesce(chars_5 / word_chars, 0) AS dup_5gram_coverage,
           coalesce(chars_7 / word_chars, 0) AS dup_7gram_coverage,
           coalesce(chars_10 / word_chars, 0) AS dup_10gram_coverage
    FROM texts LEFT JOIN repeats USING (row_no) LEFT JOIN lines USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND dup_line_coverage <= 0.20 AND dup_3gram_coverage <= 0.40 AND dup_5gram_coverage <= 0.20
           AND dup_7gram_coverage <= 0.18 AND dup_10gram_coverage <= 0.15 AS kept,
       dup_line_coverage, dup_3gram_coverage, dup_5gram_coverage, dup_7gram_coverage, dup_10gram_coverage
FROM measured
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS digest_bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || digest_bits[i:i + 4])::INTEGER] FOR i IN range(1, 160, 5)],
           ''
       ) AS payload_digest,
       if(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM response_id, response_id, NULL) AS refers_to
FROM payloads
"""
