"""DuckDB SQL for the named queries whose result it can state. The tests compare the two."""

from ambit.llm.boilerplate import LINE_AFFIX_CHARS
from ambit.llm.quality import STOP_WORDS

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_HAS_WORD_SQL = r"regexp_matches(line, '[^\x20\x09-\x0D]')"
_IS_FREQUENT_SQL = "n_with >= 2 AND 100 * n_with > n_pages"
_STOP_WORDS_SQL = ", ".join(
    f"'{word}', '{word.capitalize()}', '{word.upper()}'" for word in sorted(STOP_WORDS)
)

QUALITY_FILTER_SQL = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF {_HAS_WORD_SQL}] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(whole, '!')) AS n_exclamations,
           len([word FOR word IN words IF word IN ({_STOP_WORDS_SQL})]) AS n_stop_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'length' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repetition' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 4 * n_exclamations > n_words THEN 'exclamations' END,
        CASE WHEN 25 * n_stop_words < n_words THEN 'stop_words' END,
        CASE WHEN 5 * n_dup_lines > 2 * n_lines THEN 'duplicate_lines' END,
        CASE WHEN n_words < 3 * n_lines THEN 'line_length' END
    ) AS failed_rules FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

BOILERPLATE_REMOVAL_SQL = f"""
WITH distinct_pages AS MATERIALIZED (
    SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS n_pages
    FROM (SELECT DISTINCT source, text FROM documents)
), worded AS (
    SELECT * FROM (
        SELECT page, source, n_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM distinct_pages)
    ) WHERE {_HAS_WORD_SQL}
), ends AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, piece) AS n_with FROM (
        SELECT *, unnest([left(trim(line, ' '), {LINE_AFFIX_CHARS}), right(trim(line, ' '), {LINE_AFFIX_CHARS})]) AS piece FROM worded
    )
), judged AS (
    SELECT page, 5 * sum(size * is_shared::INT) >= 4 * sum(size) AS is_copy
    FROM (SELECT page, place, strlen(line) AS size, bool_or({_IS_FREQUENT_SQL}) AS is_shared FROM ends GROUP BY ALL)
    GROUP BY page
), counted AS (
    SELECT source, line, n_pages, count(DISTINCT if(is_copy, 0, page)) AS n_with
    FROM worded JOIN judged USING (page) GROUP BY ALL
), lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), marked AS (
    SELECT lines.*, coalesce({_IS_FREQUENT_SQL}, false) AS dropped
    FROM lines LEFT JOIN counted ON lines.source IS NOT DISTINCT FROM counted.source AND lines.line = counted.line
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped
    FROM marked GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

JACCARD_CLUSTERS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start : start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents) WHERE len(words) > 0
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle) WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reach JOIN links USING (doc_id)
)
SELECT doc_id, min(origin) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links,
       doc_id = min(origin) AS kept
FROM reach GROUP BY doc_id
"""
