"""Table storage tests: replayed, empty and failed writes, keys that change partition, merging and compaction."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    get_final_plan,
    create_session_with_conf,
    make_df,
)
from tillflow.session import run_concurrently
from tillflow.sources import tables
from tillflow.sources.files import Folder
from tillflow.sources.keyed_tables import KeyedLayout, RunningAggregate
from tillflow.sources.ranges import Ranges
from tillflow.sources.scratch import materialize, short_lived_scratch
from tillflow.sources.tables import FamilyLayout, Layout

SCHEMA = "id string, version bigint, day date"
APPEND_LAYOUT = Layout("appended", SCHEMA, day="day")
DAILY_LAYOUT = FamilyLayout("by_day", SCHEMA, split_by="day")
KEYED_LAYOUT = KeyedLayout(
    "keyed",
    SCHEMA,
    day="day",
    key=("id",),
    version=("version",),
    day_can_change=True,
    ranged=("id",),
    tally=RunningAggregate(
        "day date", "ids bigint", lambda df: df.withColumn("ids", F.lit(1))
    ),
)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_unwritten_table_is_empty(store):
    for layout in (APPEND_LAYOUT, DAILY_LAYOUT, KEYED_LAYOUT):
        df = layout.at(store).read()
        assert (df.columns, df.count()) == (["id", "version", "day"], 0)


def test_append_skips_empty_and_duplicate_batches(store, rows):
    table = APPEND_LAYOUT.at(store)
    df = rows(("a", 1, MONDAY))
    assert [
        table.append(rows(), "none"),
        table.append(df, "first"),
        table.append(df, "first"),
    ] == [0, 1, 0]
    assert len(list(Path(table.folder.path).glob("commit=*"))) == 1
    assert_rows_equal(table.read(), df)


def test_failed_write_is_cleaned_up_and_can_be_retried(spark, store, rows):
    table = APPEND_LAYOUT.at(store)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(1).withColumns(
                {"version": F.raise_error("lost"), "day": F.lit(MONDAY)}
            ),
            "first",
        )
    assert table.folder.names() == []
    assert table.append(rows(("a", 1, MONDAY)), "first") == 1


def test_replace_preserves_snapshot_for_existing_reader(store, rows):
    table = APPEND_LAYOUT.at(store)
    table.replace(rows(("a", 1, MONDAY)))
    snapshot_df = table.read()
    table.replace(rows())
    assert (snapshot_df.count(), table.read().count(), len(table.superseded())) == (
        1,
        0,
        1,
    )


def test_table_family_overwrites_only_partitions_in_input(store, rows):
    table = DAILY_LAYOUT.at(store)
    for _ in range(2):
        table.append(rows(("a", 1, MONDAY), ("b", 1, TUESDAY)), "first")
    table.replace(rows(("c", 1, TUESDAY)))
    assert_rows_equal(table.read(), [("a", 1, MONDAY), ("c", 1, TUESDAY)])
    assert (store / "by_day").names() == ["day=2024-01-01", "day=2024-01-02"]


def test_out_of_order_upserts_keep_latest_version_across_commit_merges(
    store, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_WIDTH", 2)
    rng = Random(3)
    versions = [
        (rng.choice("abcdefgh"), n, rng.choice([MONDAY, TUESDAY]))
        for n in rng.sample(range(42), 42)
    ]
    table, expected = KEYED_LAYOUT.at(store), {}
    for start in range(0, len(versions), 6):
        batch = versions[start : start + 6]
        table.upsert(rows(*batch), f"batch_{start}")
        for row in batch:
            expected[row[0]] = max(row, expected.get(row[0], row))
        assert_rows_equal(
            table.read().filter(F.col("day") == MONDAY),
            [row for row in expected.values() if row[2] == MONDAY],
        )
    daily_counts = Counter(day for _, _, day in expected.values()).items()
    assert_rows_equal(table.tallies(), daily_counts)
    assert [commit.span for commit in table.commits()] == [4, 2, 1]
    assert table.upsert(rows(*versions[:6]), "batch_0") == 0
    table.compact()
    assert_rows_equal(table.versions(), expected.values())
    assert_rows_equal(table.tallies(), daily_counts)


def _count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _count_shuffled_rows(plan.plan())
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        _count_shuffled_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )


def test_sparse_key_lookup_does_not_shuffle_stored_table(spark, tmp_path):
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    table = KEYED_LAYOUT.at(Folder(session, tmp_path))
    records = [(str(n), 1, MONDAY) for n in range(10_000, 30_000)]
    table.upsert(make_df(session, SCHEMA, records), "all")
    matched_df = table.matching(
        make_df(
            session, SCHEMA, [*records[::100], (None, 1, MONDAY), ("new", 1, MONDAY)]
        )
    )
    assert_rows_equal(matched_df.collect(), records[::100])
    assert (
        0
        < _count_shuffled_rows(matched_df._jdf.queryExecution().executedPlan())
        < len(records) / 10
    )


def test_date_filter_prunes_partitions_after_key_changes_partition(store, rows):
    table = KEYED_LAYOUT.at(store)
    table.upsert(rows(("a", 1, MONDAY), ("b", 2, MONDAY)), "first")
    table.upsert(rows(("a", 3, TUESDAY)), "second")
    monday_df = table.read().filter(F.col("day") == MONDAY)
    assert_rows_equal(monday_df, [("b", 2, MONDAY)])
    assert (
        "= 2024-01-01"
        in get_final_plan(monday_df)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")[0]
    )


def test_range_read_excludes_late_stale_version_in_single_commit_partition(store, rows):
    table = replace(KEYED_LAYOUT, ranged=("day",)).at(store)
    table.upsert(rows(("a", 2, TUESDAY)), "first")
    table.upsert(rows(("a", 1, MONDAY)), "late")
    assert table.read(Ranges("day", [(MONDAY, MONDAY)])).isEmpty()


def test_interrupted_compaction_preserves_existing_data(store, rows, monkeypatch):
    table = replace(KEYED_LAYOUT, tally=None).at(store)
    table.load_increments(
        rows(("a", 1, MONDAY), ("a", 2, TUESDAY)).withColumn("part", F.col("version")),
        "part",
    )

    def fail(*_):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(Folder, "move_to", fail)
        table.compact()
    assert (table.versions().count(), table.read().collect()) == (
        2,
        [("a", 2, TUESDAY)],
    )
    table.compact()
    assert (table.versions().count(), table.read().collect()) == (
        1,
        [("a", 2, TUESDAY)],
    )


def test_write_lists_only_fixed_size_head_directory(store, rows, monkeypatch):
    table = KEYED_LAYOUT.at(store)
    list_names = Folder.names
    listed_paths = set()
    table.upsert(rows(("a", 1, MONDAY)), "first")
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, *prefix: listed_paths.add(folder.path)
        or list_names(folder, *prefix),
    )
    table.upsert(rows(("a", 2, TUESDAY)), "second")
    assert_rows_equal(table.read(), [("a", 2, TUESDAY)])
    assert listed_paths == {(table.folder / "_head").path}
    assert len((table.folder / "_head").names()) == 1


def test_single_late_key_does_not_widen_upsert_scan(store, rows):
    table = KEYED_LAYOUT.at(store)
    for start_id in (8_000, 9_000, 10_000, 11_000):
        table.upsert(
            rows(*[(str(start_id + n), 1, MONDAY) for n in range(100)]),
            f"from_{start_id}",
        )
    matched_df = table.matching(
        rows(("8007", 2, MONDAY), ("12000", 1, MONDAY), ("12001", 1, MONDAY))
    )
    assert_rows_equal(matched_df, [("8007", 1, MONDAY)])
    assert all("from_8000" in path for path in matched_df.inputFiles())


def test_sparse_key_lookup_returns_all_matches(store, rows):
    table = KEYED_LAYOUT.at(store)
    records = [(f"{n * 7919}é{'x' * (n % 5)}", 1, MONDAY) for n in range(6000)]
    table.upsert(rows(*records), "all")
    for lookup_records in (records[::50], records):
        assert_rows_equal(table.matching(rows(*lookup_records)), lookup_records)


def test_concurrent_write_is_rejected(store, rows):
    table = APPEND_LAYOUT.at(store)
    table.append(rows(("a", 1, MONDAY)), "first")
    with pytest.raises((OSError, Py4JJavaError)):
        table.append(
            rows(("b", 1, MONDAY)),
            "slow",
            complete=lambda _: table.append(rows(("c", 1, MONDAY)), "quick"),
        )
    assert_rows_equal(table.read().select("id"), [("a",), ("c",)])


def test_scratch_files_are_deleted_on_context_exit(spark):
    with short_lived_scratch():
        (files,) = run_concurrently(
            spark, lambda: None, lambda: materialize(spark.range(3)).inputFiles()
        )[1:]
    assert files and not any(Folder(spark, path).exists() for path in files)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
