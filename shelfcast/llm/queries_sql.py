"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

SEPARATOR = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
WORDS_SQL = f"regexp_extract_all({LOWERCASE_TEXT_SQL}, '[^{SEPARATOR}]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {WORDS_SQL} AS words,
        regexp_extract_all({LOWERCASE_TEXT_SQL}, '[{SEPARATOR}]*[^{SEPARATOR}]+') AS padded
    FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {WORDS_SQL} AS words, least(len(words), 13) AS n
    FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([words[k:k + n - 1] FOR k IN range(1, len(words) - n + 2)]) AS passage
    FROM items WHERE n > 0),
passages AS (
    SELECT doc_id, start, ahead[1:n] AS passage
    FROM (SELECT doc_id, start, list(word) OVER next_words AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
            FROM docs)
        WINDOW next_words AS (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING))
    JOIN (SELECT DISTINCT n FROM windows) ON n <= len(ahead)),
hits AS (
    SELECT doc_id, list(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word
        FROM passages JOIN windows USING (passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(len(hit), 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(len([k FOR k IN hit IF NOT list_contains(hit, k - 1)]), 0)::INT AS n_spans,
    (length(array_to_string(padded[1:list_min(hit)], '')) - length(words[list_min(hit)]))::INT
        AS first_hit_offset
FROM docs LEFT JOIN hits USING (doc_id)
"""
