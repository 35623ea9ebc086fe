"""Brute-force DuckDB SQL reference implementations of three of the corpus queries."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_LINES_SQL = """
    SELECT doc_id, source, text, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)"""

SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 90 * (a.size + b.size - overlap)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

QUALITY_VERDICTS = f"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS content
    FROM worded
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, md5(text) AS page, line,
        regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), {_WORD_PATTERN}) AS form
    FROM ({_LINES_SQL}) WHERE len(form) > 0
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, form) AS with_line,
        with_line > 5 AND (with_line > 50 OR 200 * with_line > count(DISTINCT page) OVER (PARTITION BY source)) AS goes
    FROM lines
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS dups, count(*) FILTER (goes) AS gone_lines,
        sum(len(form)) FILTER (goes) AS gone_words
    FROM counted GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, coalesce(dups, 0) AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(gone_words, 0) <= n_words AS kept,
    coalesce(gone_lines, 0) AS n_removed_lines, coalesce(gone_words, 0)::BIGINT AS n_removed_words,
    2 * n_removed_words > n_words AS depleted
FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
"""

DEDUPLICATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, number, line, trim(line, {_WHITE_SPACE}) AS content FROM ({_LINES_SQL})
), ahead AS (
    SELECT doc_id, list(number) OVER next_three AS numbers, list(content) OVER next_three AS contents,
        count(*) OVER (PARTITION BY doc_id) AS n_lines
    FROM lines WHERE content <> ''
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, numbers[1] AS first, numbers[size] AS last, contents[1:size] AS run, n_lines
    FROM ahead, range(1, 4) AS sizes(size) WHERE size <= len(numbers)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS goes
    FROM (FROM runs
          WHERE len(run) IN (3, n_lines) OR len(regexp_extract_all(array_to_string(run, ' '), {_WORD_PATTERN})) >= 50
          QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1)
), rejoined AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text,
        list(number::INT ORDER BY number) FILTER (goes) AS gone
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, rejoined.text, coalesce(len(gone), 0) AS n_removed_lines, coalesce(gone, []) AS removed_lines
FROM documents LEFT JOIN rejoined USING (doc_id)
"""
