"""DuckDB SQL equivalents of the queries in ``search``."""

from tillflow.plans.common_sql import SALES, percent_sql, parse_date_sql

_DEFAULT_TOKEN_PATTERN = r"'\p{Han}|[a-z0-9]+'"
_DICTIONARY_TOKEN_PATTERN = f"""(
    SELECT coalesce(string_agg(regexp_escape(lower(word)) || '|', '' ORDER BY length(word) DESC), '') || {_DEFAULT_TOKEN_PATTERN}
    FROM search_words WHERE word <> '')"""


def _tokens(column: str, pattern: str = _DEFAULT_TOKEN_PATTERN) -> str:
    return f"regexp_extract_all(lower(coalesce({column}, '')), {pattern})"


def _hits_cte(cte_name: str, pattern: str) -> str:
    return f"""{cte_name} AS (
    SELECT request_id, terms, s.*
    FROM (SELECT request_id, {parse_date_sql('dt')} AS dt, list_distinct({_tokens('keyword', pattern)}) AS terms
          FROM search_requests) r
    JOIN (SELECT *, {_tokens('sku_name', pattern)} AS tokens FROM sales) s
        ON s.dt = r.dt AND len(terms) > 0 AND list_has_all(tokens, terms))"""


_DEFAULT_KEYWORD_HITS = f"""hits AS (
    SELECT 0 AS request_id, ['手', '机', '5g'] AS terms, *, {_tokens('sku_name')} AS tokens FROM sales
    WHERE list_has_all(tokens, terms))"""

_SCORES = f"""corpus AS (SELECT {_tokens('sku_name')} AS tokens FROM sales),
frequencies AS (
    SELECT term, count(*) AS df FROM (SELECT unnest(list_distinct(tokens)) AS term FROM corpus) GROUP BY term),
parts AS (
    SELECT *, len(list_filter(tokens, lambda token: token = term)) AS tf
    FROM (SELECT request_id, order_detail_id, dt, sku_name, tokens, unnest(terms) AS term FROM hits)
    JOIN frequencies USING (term), (SELECT count(*) AS n, avg(len(tokens)) AS mean_length FROM corpus)),
scores AS (
    SELECT request_id, order_detail_id, dt, sku_name,
        round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
            / (tf + 1.2 * (0.25 + 0.75 * len(tokens) / mean_length))), 6) AS score
    FROM parts GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, dt ORDER BY score DESC, order_detail_id) AS pos
    FROM scores)"""

SALE_SEARCH = f"""
WITH {SALES}, {_hits_cte('hits', _DEFAULT_TOKEN_PATTERN)}, {_SCORES},
totals AS (
    SELECT request_id, startpage::BIGINT AS startpage, page_size, count(order_detail_id) AS total,
        count(*) FILTER (user_age < 20) AS young, count(*) FILTER (user_age BETWEEN 20 AND 29) AS middle,
        count(*) FILTER (user_age >= 30) AS older
    FROM search_requests LEFT JOIN hits USING (request_id) WHERE startpage >= 1 AND page_size >= 1 GROUP BY 1, 2, 3),
genders AS (
    SELECT request_id, list({{'name': if(user_gender = 'M', '男', '女'), 'rate': {percent_sql('n', 'total')}}}
        ORDER BY n DESC, user_gender)[:2] AS rates
    FROM (SELECT request_id, user_gender, count(*) AS n FROM hits WHERE user_gender IS NOT NULL GROUP BY ALL)
    JOIN totals USING (request_id) GROUP BY request_id),
shown AS (
    SELECT request_id, list(order_detail_id ORDER BY pos) AS ids FROM ranked JOIN totals USING (request_id)
    WHERE pos > (startpage - 1) * page_size AND pos <= startpage * page_size GROUP BY request_id)
SELECT request_id, total,
    list_concat(rates, [{{'name': '20岁以下', 'rate': {percent_sql('young', 'total')}}},
        {{'name': '20-30岁', 'rate': {percent_sql('middle', 'total')}}},
        {{'name': '30岁以上', 'rate': {percent_sql('older', 'total')}}}]) AS rate_list,
    coalesce(ids, []) AS sale_ids
FROM totals LEFT JOIN genders USING (request_id) LEFT JOIN shown USING (request_id)
"""

SEARCH_RELEVANCE = f"""
WITH {SALES}, {_DEFAULT_KEYWORD_HITS}, {_SCORES}
SELECT order_detail_id, dt, sku_name, score, pos, (pos + 4) // 5 AS page FROM ranked
"""

SEARCH_FACETS = f"""
WITH {SALES}, {_hits_cte('found', _DEFAULT_TOKEN_PATTERN)},
buckets AS (
    SELECT request_id, 'user_gender' AS facet, user_gender AS bucket, count(*) AS hits,
        row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, user_gender) AS pos
    FROM found WHERE user_gender IS NOT NULL GROUP BY request_id, user_gender QUALIFY pos <= 2
    UNION ALL SELECT request_id, 'user_age', user_age::VARCHAR, count(*),
        row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, user_age) AS pos
    FROM found WHERE user_age IS NOT NULL GROUP BY request_id, user_age QUALIFY pos <= 100)
SELECT request_id, facet, bucket, hits, pos::INTEGER AS pos, total
FROM buckets JOIN (SELECT request_id, count(*) AS total FROM found GROUP BY request_id) USING (request_id)
"""

SEARCH_AGE_BANDS = f"""
WITH {SALES}, {_DEFAULT_KEYWORD_HITS},
counts AS (
    SELECT dt, band, count(order_detail_id) AS total, count(*) FILTER (user_age BETWEEN low AND high) AS hits,
        count(DISTINCT user_age) FILTER (user_age BETWEEN low AND high) AS ages
    FROM (SELECT DISTINCT dt FROM sales) LEFT JOIN hits USING (dt),
        (VALUES ('under_20', -99999, 19), ('20_to_29', 20, 29), ('30_and_over', 30, 99999)) bands(band, low, high)
    GROUP BY dt, band)
SELECT dt, band, total, hits, {percent_sql('hits', 'total')} AS pct, {percent_sql('ages', 'total')} AS legacy_pct FROM counts
"""

SKU_NAME_TOKENS = f"""
SELECT sku_name, {_tokens('sku_name')} AS tokens, {_tokens('sku_name', _DICTIONARY_TOKEN_PATTERN)} AS dict_tokens
FROM (SELECT DISTINCT sku_name FROM order_detail WHERE sku_name IS NOT NULL)
"""

SEARCH_DICTIONARY_REINDEX = f"""
WITH {SALES}, {_hits_cte('plain', _DEFAULT_TOKEN_PATTERN)}, {_hits_cte('listed', _DICTIONARY_TOKEN_PATTERN)},
either AS (
    SELECT request_id, plain.dt IS NOT NULL AS by_plain, listed.dt IS NOT NULL AS by_list
    FROM plain FULL JOIN listed USING (request_id, order_detail_id))
SELECT request_id, count(*) FILTER (by_plain) AS plain_hits, count(*) FILTER (by_list) AS dict_hits,
    count(*) FILTER (NOT by_list) AS lost, count(*) FILTER (NOT by_plain) AS gained
FROM search_requests LEFT JOIN either USING (request_id) GROUP BY request_id
"""

DICTIONARY_CANDIDATES = r"""
WITH places AS (
    SELECT sku_name, unnest(range(1, length(sku_name) + 1)) AS place FROM (SELECT DISTINCT sku_name FROM order_detail)),
strings AS (SELECT sku_name, size, substr(sku_name, place, size) AS word FROM places, range(1, 5) AS sizes(size)),
counts AS (
    SELECT word, count(*) AS n, count(DISTINCT sku_name) AS name_count FROM strings
    WHERE length(word) = size AND regexp_full_match(word, '\p{Han}+') GROUP BY word),
cuts AS (SELECT *, unnest(range(1, length(word))) AS cut FROM counts WHERE n >= 5)
SELECT w.word, w.n AS occurrences, w.name_count,
    min(w.n * (SELECT sum(n) FROM counts WHERE length(word) = 1) / (a.n * b.n)) AS cohesion,
    EXISTS (SELECT 1 FROM search_words s WHERE s.word = w.word) AS known
FROM cuts w JOIN counts a ON a.word = substr(w.word, 1, cut) JOIN counts b ON b.word = substr(w.word, cut + 1)
GROUP BY w.word, w.n, w.name_count
"""
