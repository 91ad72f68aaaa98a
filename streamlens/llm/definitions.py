"""Reference implementations in DuckDB SQL, used by the tests to validate query results."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL.format("text"))} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 2], ' ') AS shingle
    FROM texts, unnest(generate_series(1, greatest(len(words) - 2, 1))) AS places(place)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlap AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlap JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""

TEXT_MEASURES = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL.format("whole")} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF len({_WORDS_SQL.format("line")}) > 0] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, place
    FROM texts, unnest(generate_series(1, len(words) - 2)) AS places(place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place : place + 2]) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated_windows, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

MATCHING_URL_RULES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'),
        ('net', '/fr/')
), urls AS (
    SELECT page_id, coalesce(url, '') AS whole,
        {_LOWERCASE_SQL.format("regexp_extract(whole, '://([^/?#]*)', 1)")} AS host,
        regexp_extract(whole, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
