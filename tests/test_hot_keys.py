"""Tests that skew-handling operators match brute-force results and distribute hot keys across tasks."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    get_final_plan,
    create_session_with_conf,
    make_df,
)
from tillflow.operators.baskets import find_co_purchased_pairs
from tillflow.operators.joins import join_as_of, join_nearby, join_lookup
from tillflow.operators.keyed import latest_per_key
from tillflow.operators.ordered import (
    max_before,
    min_after,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from tillflow.session import PIECE_ROWS


def _make_skewed_df(spark, num_rows: int):
    """Create an (id, key) DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


@pytest.mark.parametrize("piece_rows", [1, 25, 10_000])
def test_running_aggregates_match_brute_force(spark, piece_rows):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, str(n % 40)]), n, rng.choice([None, -3, n]))
        for n in range(400)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [v for k, p, v in rows if k == key and p < position]
        non_null = [v for v in preceding if v is not None]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                len(preceding),
                sum(non_null),
                max(non_null, default=None),
                min(following, default=None),
            )
        )
    df = make_df(
        create_session_with_conf(spark, {PIECE_ROWS: piece_rows}),
        "key string, place int, value int",
        rows,
    )
    aggregates = {
        "a": rows_before(),
        "b": sum_before("value"),
        "c": max_before("value"),
        "d": min_after("value"),
    }
    assert_rows_equal(
        with_running_aggregates(df, ["key"], ["place"], **aggregates), expected
    )


def test_row_numbering_distributes_hot_key_across_tasks(spark):
    session = create_session_with_conf(
        spark, {PIECE_ROWS: 200, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    numbered_df = with_running_aggregates(
        _make_skewed_df(session, 30_000), ["key"], ["id"], earlier=rows_before()
    )
    hot_key_rows = [
        row
        for row in numbered_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    ]
    assert all(row.earlier * 3 == row.id for row in hot_key_rows)
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 3
    )


def test_latest_per_key_reduces_hot_key_before_shuffle(spark):
    plan = get_final_plan(latest_per_key(_make_skewed_df(spark, 100), ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_aqe_splits_skewed_partitions_for_lookup_join_but_not_plain_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = _make_skewed_df(create_session_with_conf(spark, skew_join_conf), 60_000)
    key_counts_df = skewed_df.groupBy("key").count()

    def get_aggregation_plan(joined_df):
        return get_final_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        )

    assert "skew=true" not in get_aggregation_plan(skewed_df.join(key_counts_df, "key"))
    assert "skew=true" in get_aggregation_plan(
        join_lookup(skewed_df, key_counts_df, ["key"])
    )


@pytest.fixture
def timelines(spark):
    rng = Random(2)
    left_rows = [
        (rng.choice(["a", "a", "b", "c"]), rng.randrange(60), n) for n in range(200)
    ]
    right_rows = [
        (rng.choice(["a", "a", "a", "b"]), rng.randrange(60), rng.randrange(100))
        for _ in range(25)
    ]
    session = create_session_with_conf(spark, {PIECE_ROWS: 20})
    dfs = make_df(session, "key string, at bigint, id int", left_rows), make_df(
        session, "key string, at bigint, value int", right_rows
    )
    return left_rows, right_rows, dfs


def test_as_of_join_matches_brute_force(timelines):
    left_rows, right_rows, dfs = timelines
    expected = [
        (
            *row,
            max(
                (v for k, ts, v in right_rows if k == row[0] and ts <= row[1]),
                default=None,
            ),
        )
        for row in left_rows
    ]
    assert_rows_equal(join_as_of(*dfs, "key", "at", "value"), expected)


@pytest.mark.parametrize("distance", [0, 3])
def test_nearby_join_matches_brute_force(timelines, distance):
    left_rows, right_rows, dfs = timelines
    matches = [
        (
            row,
            [
                v
                for k, ts, v in right_rows
                if k == row[0] and abs(ts - row[1]) <= distance
            ],
        )
        for row in left_rows
    ]
    expected = [(*row, max(values)) for row, values in matches if values]
    assert_rows_equal(join_nearby(*dfs, "key", "at", "value", distance), expected)


@pytest.mark.parametrize("bulk_size", [2, 12])
def test_pairs_in_bulk_baskets_are_counted_exactly(spark, bulk_size):
    rng = Random(4)
    baskets = [
        sorted(map(str, rng.sample(range(50), size)))
        for size in [45, 30, 30, 14] + [1, 2, 3, 4, 7] * 25
    ]
    sku_counts = Counter(sku for basket in baskets for sku in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            sku_counts[a],
            sku_counts[b],
            count * len(baskets) / (sku_counts[a] * sku_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    order_lines = [
        (str(order), sku)
        for order, basket in enumerate(baskets)
        for sku in [*basket, basket[0], None]
    ]
    assert_rows_equal(
        find_co_purchased_pairs(
            make_df(spark, "order_id string, sku_id string", order_lines), bulk_size
        ),
        expected,
    )
