"""Reference DuckDB SQL for the parts of the corpus jobs that need no training. Tests compare the jobs against it."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM (SELECT doc_id, translate(text, {_LOWERCASE_TRANSLATE_ARGS}) AS text FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

TEXT_STATISTICS_SQL = rf"""
WITH parts AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF line ~ '(?s).*[^\x20\x09-\x0D].*'] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest([words[i : i + 4] FOR i IN range(1, len(words) - 3)]) AS five
    FROM parts
), repeats AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
), counted AS (
    SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT place) FROM repeats WHERE repeats.doc_id = parts.doc_id) AS n_repeat_words
    FROM parts
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM counted
"""

LONGEST_URL_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
