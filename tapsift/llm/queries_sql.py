"""DuckDB reference SQL for the corpus query results that can be expressed in SQL."""

# The columns of ``quality_rules`` that do not depend on hashing.
TEXT_COUNTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_id, place, list(word) OVER (
               PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS five
    FROM placed
), repeated AS (
    SELECT row_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_id)
"""

LINE_DEDUP = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, string_split(text, chr(10)) AS parts,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT page, source, site_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM pages
), counted AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare,
           count(DISTINCT page) OVER (PARTITION BY source, bare) AS n_pages
    FROM lines
), judged AS (
    SELECT *, bare <> '' AND n_pages >= 3 AND n_pages * 100 > site_pages * 2 AS dropped FROM counted
), edited AS (
    SELECT page, string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped) AS rest,
           count(*) FILTER (dropped) AS removed
    FROM judged GROUP BY page
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(removed, 0) AS n_lines_removed
FROM pages LEFT JOIN edited USING (page)
"""

JACCARD_JOIN = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), overlaps_found AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM overlaps_found JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""
