"""DuckDB equivalents of the predefined corpus queries that can be expressed in SQL."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
)"""


def _build_windows_cte(ngram_size: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, word, place, CASE WHEN place + {ngram_size - 1} <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) END AS passage
    FROM placed
)"""


REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE}, {_build_windows_cte(35)}, judged AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH {_WORDS_CTE}, {_build_windows_cte(5)}, judged AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT doc_id FROM judged QUALIFY bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_extract_all(lower(line), '[\p{{L}}\p{{M}}\p{{N}}]+') AS terms
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM worded)
), boilerplate AS (
    FROM lines WHERE len(terms) > 0
    QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY source, terms) > 10
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        (SELECT count(*) - count(DISTINCT line) FROM lines WHERE doc_id = d.doc_id AND line_words > 0) AS n_dup_lines,
        (SELECT count(*) FROM covered WHERE doc_id = d.doc_id) AS n_repeat_words,
        (SELECT count(*) FROM boilerplate WHERE doc_id = d.doc_id) AS lines_cut,
        (SELECT coalesce(sum(line_words), 0)::BIGINT FROM boilerplate WHERE doc_id = d.doc_id) AS words_cut
    FROM worded d
)
SELECT * EXCLUDE (lines_cut, words_cut), n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - words_cut >= greatest(10, n_words / 4) AS kept,
    lines_cut AS n_boilerplate_lines, words_cut AS n_boilerplate_words
FROM measured
"""
