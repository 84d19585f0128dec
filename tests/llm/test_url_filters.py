"""Tests for the URL filter against a per-capture replay of the blocklist history. All hosts are fictitious."""

import random

from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import (
    timestamp_at,
    collect_sorted_rows,
    create_session_with_conf,
    make_df,
)
from tillflow.llm.url_filters import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from tillflow.session import PIECE_ROWS


def make_timestamped_df(spark, schema, rows):
    return make_df(
        spark,
        schema,
        [[timestamp_at(x) if isinstance(x, int) else x for x in row] for row in rows],
    )


def make_blocklist_df(spark, rows):
    schema = "pattern string, action string, listed_at timestamp, expires_at timestamp"
    return make_timestamped_df(spark, schema, rows).withColumn(
        "category", F.lit("spam")
    )


def make_captures_df(spark, rows):
    return make_timestamped_df(
        spark, "url string, fetched_at timestamp, expected string", rows
    )


def assert_filter_results(spark, captures, entries):
    classified_df = classify_captures(
        with_conflicting_columns(make_captures_df(spark, captures), "kept"),
        make_blocklist_df(spark, entries),
    )
    rows = classified_df.collect()
    assert len(rows) == len(captures)
    assert [(row.url, row.verdict) for row in rows if row.verdict != row.expected] == []
    assert all(row.kept == (row.verdict in ("allowed", "unlisted")) for row in rows)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_entries_are_valid_until_expired_or_superseded(spark):
    entries = [
        ("a.example", "block", 10, 90),
        ("A.example.", "allow", 10, None),
        ("a.example/", "remove", 20, None),
        *[("a.example", "block", 30, 40)] * 2,
        ("a.example", "allow", 50, None),
        ("b.example", "block", 60, 60),
        *[
            (None, "block", 1, None),
            ("", "block", 1, None),
            ("c.example", "ban", 1, None),
            ("c.example", None, 1, 2),
        ],
        ("c.example", "block", None, None),
    ]
    expected = [
        ("a.example", "block", 10, 20),
        ("a.example", "block", 30, 40),
        ("a.example", "allow", 50, None),
    ]
    intervals_df = build_validity_intervals(make_blocklist_df(spark, entries))
    assert collect_sorted_rows(intervals_df.drop("category")) == collect_sorted_rows(
        make_blocklist_df(spark, expected).drop("category")
    )


def test_most_specific_active_entry_applies_after_url_normalization(spark):
    entries = [
        ("bad.example", "block", 10, 50),
        ("bad.example/ok", "allow", 20, 30),
        ("0.0.1", "block", 0, None),
    ]
    captures = [
        ("http://bad.example", 9, "unlisted"),
        *[("http://bad.example", 10, "blocked")] * 2,
        ("http://bad.example", 50, "unlisted"),
        (" HTTPS://good.example:x@WWW.Bad.Example.:8080/?q=/ok#/ok ", 25, "blocked"),
        ("//bad.example//ok/page", 25, "allowed"),
        ("bad.example/ok/page", 30, "blocked"),
        ("http://bad.example/okay", 25, "blocked"),
        ("http://" + "deep." * 5000 + "bad.example/ok" + "/deep" * 5000, 25, "allowed"),
        ("http://notbad.example/@bad.example", 25, "unlisted"),
        ("http://bad.example.org", 25, "unlisted"),
        ("http://10.0.0.1/", 25, "unlisted"),
        ("http://[::1]:80/", 25, "unlisted"),
        *[
            (url, 25, "invalid")
            for url in (None, "", "http://", "http:///path", "two words", "http://...")
        ],
        ("http://bad.example", None, "invalid"),
    ]
    assert_filter_results(spark, captures, entries)


def test_skewed_host_with_long_history_matches_blocklist_replay(spark):
    rng = random.Random(1)
    patterns = [
        "www.hot.example/a",
        "www.hot.example",
        "hot.example/a/b",
        "hot.example",
    ]
    listing_times = [rng.randrange(500) for _ in range(300)]
    entries = [
        (rng.choice(patterns), rng.choice(ACTIONS), ts, rng.choice([None, ts + 4]))
        for ts in listing_times
    ]

    def get_expected_verdict(matching_patterns, fetched_at):
        for pattern in matching_patterns:
            history = [
                (t, ACTIONS.index(a), expires_at or 999, a)
                for p, a, t, expires_at in entries
                if p == pattern and t <= fetched_at
            ]
            *_, expires_at, action = max(history, default=(0, "remove"))
            if action != "remove" and fetched_at < expires_at:
                return f"{action}ed"
        return "unlisted"

    patterns_by_url = {
        "https://www.hot.example/a/b": patterns,
        "https://hot.example/a": patterns[3:],
    }
    captures = [
        (url, ts, get_expected_verdict(url_patterns, ts))
        for url, url_patterns in patterns_by_url.items()
        for ts in range(500)
    ]
    assert_filter_results(
        create_session_with_conf(spark, {PIECE_ROWS: 100}), captures, entries
    )


def test_empty_tables(spark):
    assert_filter_results(spark, [("http://a.example", 1, "unlisted")], [])
    assert_filter_results(spark, [], [("a.example", "block", 1, None)])
