"""Naive DuckDB reference implementations of some of the queries.

They are not meant to scale and share no logic with the operators, so they can validate the
operators' results independently.
"""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents
),
items AS (
    SELECT
        item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words,
        least(len(words), 13) AS width
    FROM benchmark
),
item_windows AS (
    SELECT item_id, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM items
    WHERE width > 0
),
doc_windows AS (
    SELECT
        doc_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS run
    FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM doc_windows
    JOIN item_windows USING (run)
)
SELECT
    doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {_NON_WHITESPACE_PATTERN}) AS all_words FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT
        doc_id, place, word,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, width = 35 AND count(*) OVER (PARTITION BY run) > 1 AS repeats FROM windows)
),
compared AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_removed
    FROM judged
)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
    count(*) FILTER (removed AND NOT follows_removed) AS n_spans
FROM documents
LEFT JOIN compared USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingled AS (
    SELECT
        doc_id,
        list_distinct([
            array_to_string(words[i + 1:i + 5], ' ')
            FOR i IN range(greatest(len(words) - 4, sign(len(words))))
        ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents)
),
postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings AS a
    JOIN postings AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT links.doc_id, reached_id FROM links JOIN reached ON other_id = reached.doc_id
)
SELECT
    doc_id, len(shingles) AS n_shingles,
    (SELECT min(reached_id) FROM reached WHERE reached.doc_id = shingled.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = shingled.doc_id) AS n_links
FROM shingled
"""
