"""Tests for quality rules against a brute-force reference and hand-computed results."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import data_dir, connect_duckdb, collect_sorted_rows, make_df
from tillflow.llm import queries, queries_sql
from tillflow.llm.quality import QualityRules, apply_quality_rules

SCHEMA = "doc_id long, source string, text string"


def expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 10 or 100 * num_repeated_words > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_brute_force_without_python_udfs(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "#> ", "\n", " \n", "\r\n", "\U0001f600"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "x " * 5),
        (201, "x " * 6),
        (202, generate_text(rng, 100_000, 40)),
        (203, "same\n" * 50_000),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows), "source", "host", "kept")
    )
    assert collect_sorted_rows(
        row[:7] for row in result_df.collect()
    ) == collect_sorted_rows((n, *expected_metrics(text)) for n, text in rows)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(spark):
    def make_unique_line(doc_id):
        return " ".join(f"own{doc_id}x{i}" for i in range(10))

    rows = [
        (
            1,
            "shop",
            f"Accept our cookies!\n{make_unique_line(1)}\n---\naccept our cookies",
        ),
        (2, "shop", f"{make_unique_line(2)}\n  ACCEPT, our cookies\n---"),
        (3, "shop", "Accept our cookies\nonly eight more words are left in here\n---"),
        (4, "blog", f"Accept our cookies\n{make_unique_line(4)}"),
        *[(5, "blog", make_unique_line(5))] * 3,
        *[
            (doc_id, None, f"{make_unique_line(doc_id)}\nNo host")
            for doc_id in (6, 7, None)
        ],
        (8, "shop", None),
    ]
    result_df = apply_quality_rules(
        make_df(spark, SCHEMA, rows), rules=QualityRules(max_line_documents=2)
    )
    assert collect_sorted_rows(
        result_df.select(
            "doc_id", "kept", "n_boilerplate_lines", "n_boilerplate_words", "text"
        )
    ) == collect_sorted_rows(
        [
            (1, True, 2, 6, f"{make_unique_line(1)}\n---"),
            (2, True, 1, 3, f"{make_unique_line(2)}\n---"),
            (3, False, 1, 3, "only eight more words are left in here\n---"),
            (4, True, 0, 0, rows[3][2]),
            *[(5, True, 0, 0, make_unique_line(5))] * 3,
            *[
                (doc_id, True, 1, 2, make_unique_line(doc_id))
                for doc_id in (6, 7, None)
            ],
            (8, False, 0, 0, None),
        ]
    )


def test_boilerplate_line_must_exceed_host_share_threshold(spark):
    rows = [
        (n, "shop", f"text {n}\n{'rare' if n < 20 else 'common'}") for n in range(100)
    ]
    result_df = apply_quality_rules(
        make_df(spark, SCHEMA, rows), rules=QualityRules(max_line_share=0.2)
    )
    assert result_df.agg(F.sum("n_boilerplate_lines")).first()[0] == 80
    assert apply_quality_rules(make_df(spark, SCHEMA, [])).collect() == []


def test_default_boilerplate_threshold_is_independent_of_host_size(spark):
    def make_notice(copies):
        return f"this notice is all that {copies} documents of the host have to say"

    texts = [make_notice(copies) for copies in (10, 11) for _ in range(copies)]
    rows = [
        (n, host, text) for host in ("small", "large") for n, text in enumerate(texts)
    ]
    rows += [(n, "large", f"text {n}") for n in range(len(texts), 30_000)]
    result_df = apply_quality_rules(make_df(spark, SCHEMA, rows)).filter(
        F.col("doc_id") < len(texts)
    )
    assert Counter((row.kept, row.text) for row in result_df.collect()) == {
        (True, make_notice(10)): 20,
        (False, ""): 22,
    }


def test_query_matches_reference_sql(spark):
    expected = (
        connect_duckdb(data_dir("sf0.01"), ["documents"])
        .sql(queries_sql.QUALITY_VERDICTS)
        .fetchall()
    )
    assert collect_sorted_rows(
        queries.quality_verdicts(spark, data_dir("sf0.01"))
    ) == collect_sorted_rows(expected)
