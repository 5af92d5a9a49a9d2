"""Brute-force reference queries in DuckDB SQL, used to validate selected query results on small tables."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TO_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

REPETITION_BASE_MEASURES = f"""
WITH texts AS (
    SELECT doc_id, ifnull(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS place FROM texts)
    QUALIFY count() OVER (PARTITION BY doc_id, words[place:place + 7]) > 1
), coverage AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, ifnull(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
    ifnull(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN coverage USING (doc_id)
"""

UNLINKED_PAGE_VERDICTS = f"""
WITH rules(domain, prefix, action) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id, translate(regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1), {_TO_LOWER_CASE}) AS host,
        regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, ifnull(action, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EXACT_NEAREST_NEIGHBOURS = """
SELECT asked.vec_id AS query_id, other.vec_id,
    list_cosine_similarity(asked.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings asked JOIN embeddings other ON asked.vec_id != other.vec_id
WHERE asked.vec_id % 50 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 5
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_TO_LOWER_CASE}), {_WORD_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count() OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY source, target, one.size, other.size
    HAVING 100 * count() >= 75 * (one.size + other.size - count())
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, (SELECT count() FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(reached) AS component_id
FROM reachable
GROUP BY doc_id
"""
