"""Tests for ingesting raw feeds into topics, checked against plain Python reference results."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    assert_rows_equal,
    data_dir,
    append_input_files,
    connect_duckdb,
    timestamp_at,
    epoch_ms_at,
    queries_with_sql,
    create_session_with_conf,
    make_df,
)
from tillflow import layouts
from tillflow.operators.changes import RoutingConfig
from tillflow.plans.feeds import (
    change_fanout_stream,
    live_topic_relay,
    log_ingest_stream,
)
from tillflow.session import REPLAY_MIN_BATCHES
from tillflow.sources.inputs import stream_input
from tillflow.sources.topics import FolderTopics, from_kafka_records, to_kafka_records
from tillflow.streaming.ingest import forward_changes, ingest_logs
from tillflow.streaming.job import Job
from tillflow.streaming.orders import keep_users
from tillflow.streaming.replay import replay

MESSAGE_SCHEMA = "topic string, msg_id bigint, row_pos int, ts bigint, value string"


@pytest.fixture(scope="module")
def stamped() -> dict[int, dict]:
    """Return the valid edge case bodies keyed by request ID, with ts set to the arrival time."""
    bodies = {}
    for request in generate_edge_case_rows()["collector_log"]:
        try:
            body = json.loads(request["body"] or "")
        except ValueError:
            continue
        if isinstance(body, dict):
            since_epoch = request["arrival_ts"] - datetime.fromtimestamp(0, UTC)
            bodies[request["request_id"]] = body | {
                "ts": since_epoch // timedelta(milliseconds=1)
            }
    return bodies


def test_logs_are_timestamped_and_routed_exactly_once_across_restarts(
    spark, awkward, stamped
):
    rows = log_ingest_stream(
        create_session_with_conf(spark, {REPLAY_MIN_BATCHES: 2}), awkward
    ).collect()
    assert sorted(row.request_id for row in rows) == sorted(stamped)
    for row in rows:
        body = stamped[row.request_id]
        assert json.loads(row.message) == body
        assert row.topic == ("startup" if body.get("type") == "startup" else "event")
        assert row.mid == (None if body.get("mid") is None else str(body["mid"]))
        assert (row.ts, row.log_date) == (
            body["ts"],
            datetime.fromtimestamp(body["ts"] // 1000, UTC).date(),
        )


def test_every_request_is_archived_or_quarantined(spark, awkward, stamped):
    store = replay(spark, awkward, ingest_logs, "collector_log")
    archived = [
        (file.parent.parent.name, json.dumps(json.loads(line), sort_keys=True))
        for file in Path(store.path).glob("archive/*/*/*.txt")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    expected_archived = [
        (
            f"log_date={datetime.fromtimestamp(body['ts'] // 1000, UTC):%F}",
            json.dumps(body, sort_keys=True),
        )
        for body in stamped.values()
    ]
    assert sorted(archived) == sorted(expected_archived)
    quarantined = (
        layouts.quarantine("ingest_logs", "collector_log").at(store).read().collect()
    )
    expected_quarantined = {
        row["request_id"]: row["body"]
        for row in generate_edge_case_rows()["collector_log"]
        if row["request_id"] not in stamped
    }
    assert {row.request_id: row.body for row in quarantined} == expected_quarantined
    assert {row.reason for row in quarantined} == {
        "empty_body",
        "malformed_json",
        "not_an_object",
    }


def test_each_changed_row_is_forwarded_once(spark, awkward):
    expected = {}
    for entry in generate_edge_case_rows()["change_log"]:
        is_shop_row_change = (
            entry["db_name"] == "shop" and entry["entry_type"] == "ROWDATA"
        )
        is_routed_insert = entry["op"] == "INSERT" and entry["table_name"] in (
            "order_info",
            "order_detail",
            "user_info",
        )
        if is_shop_row_change and (
            is_routed_insert
            or (entry["op"], entry["table_name"]) == ("UPDATE", "user_info")
        ):
            for position, image in enumerate(entry["row_images"] or []):
                if image is not None:
                    fields = {
                        pair["name"]: pair["value"]
                        for pair in image
                        if pair and pair["name"] is not None
                    }
                    expected[entry["seq"], position] = (
                        entry["table_name"],
                        entry["ts"],
                        fields.get("id"),
                        fields,
                    )
    rows = change_fanout_stream(spark, awkward).collect()
    assert len(rows) == len(expected)
    assert {
        (row.seq, row.row_pos): (row.topic, row.ts, row.id, json.loads(row.message))
        for row in rows
    } == expected


def test_custom_routing_deduplicates_entries_redelivered_after_restart(
    spark, store, tmp_path
):
    def make_entry(seq: int, op: str) -> dict:
        metadata = {
            "db_name": "outlet",
            "table_name": "cart",
            "entry_type": "ROWDATA",
            "op": op,
        }
        return {
            "seq": seq,
            "ts": epoch_ms_at(0),
            **metadata,
            "row_images": [[{"name": "id", "value": "1"}]],
        }

    for entries in (
        [make_entry(5, "DELETE"), make_entry(6, "INSERT")],
        [make_entry(5, "DELETE"), make_entry(4, "DELETE")],
    ):
        with Job(
            spark,
            append_input_files(tmp_path, change_log=entries),
            store.path,
            str(tmp_path / "progress"),
        ) as job:
            forward_changes(
                job,
                job.stream("change_log"),
                RoutingConfig("outlet", (("cart", "DELETE"),)),
            )
    assert_rows_equal(
        FolderTopics(store).read().select("topic", "msg_id"), [("cart", 4), ("cart", 5)]
    )


def test_feeds_support_plain_text_and_json_lines(spark, tmp_path):
    log_path = tmp_path / "collector_log.text"
    log_path.write_text('{"type":"startup","mid":"a","ts":1}\n' * 2 + "not json\n")
    os.utime(log_path, (60, 60))
    expected = [("startup", 60_000, '{"ts":60000,"type":"startup","mid":"a"}')] * 2
    messages_df = log_ingest_stream(spark, str(tmp_path))
    assert_rows_equal(messages_df.select("topic", "ts", "message"), expected)
    assert messages_df.select("request_id").distinct().count() == 2

    metadata = {
        "db_name": "shop",
        "table_name": "user_info",
        "entry_type": "ROWDATA",
        "op": "UPDATE",
    }
    entry = {
        "seq": 3,
        "ts": 5,
        **metadata,
        "row_images": [[{"name": "id", "value": "7"}]],
    }
    (tmp_path / "change_log.json").write_text(json.dumps(entry))
    assert_rows_equal(
        change_fanout_stream(spark, str(tmp_path)),
        [(3, 0, "user_info", 5, "7", '{"id":"7"}')],
    )


def test_missing_stream_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="change_log.parquet"):
        stream_input(spark, str(tmp_path), "change_log")


def test_subscribers_honor_starting_offsets_and_checkpoint_independently(spark, store):
    topics = FolderTopics(store)

    def publish(user_id: str) -> None:
        topics.publish(
            make_df(
                spark,
                MESSAGE_SCHEMA,
                [("user_info", 1, 0, epoch_ms_at(0), json.dumps({"id": user_id}))],
            ),
            user_id,
        )

    def consume_user_ids(subscriber: str, from_latest: bool) -> set[str]:
        with Job(
            spark,
            None,
            (store / subscriber).path,
            (store / f"{subscriber}_progress").path,
            topics=topics,
        ) as job:
            keep_users(job, job.subscribe("user_info", from_latest))
        return {row.id for row in layouts.USERS.at(job.store).read().collect()}

    publish("before")
    assert consume_user_ids("newcomer", from_latest=True) == set()
    publish("after")
    assert consume_user_ids("newcomer", from_latest=True) == {"after"}
    assert consume_user_ids("archivist", from_latest=False) == {"before", "after"}


def test_messages_round_trip_through_kafka_records(spark):
    records_df = to_kafka_records(
        make_df(
            spark, MESSAGE_SCHEMA, [("event", 7, 2, epoch_ms_at(1), '{"a":"手机"}')]
        )
    )
    assert "key" not in records_df.columns
    received_df = records_df.withColumns(
        {
            "value": F.col("value").cast("binary"),
            "offset": F.lit(99),
            "timestamp": F.lit(timestamp_at(5)),
        }
    ).withColumn("partition", F.lit(0))
    assert from_kafka_records(received_df).collect() == [
        (7, 2, epoch_ms_at(1), '{"a":"手机"}')
    ]


def test_records_without_headers_are_ordered_by_broker_time_then_partition_and_offset(
    spark,
):
    positions = [
        (5, 0, 900),
        (5, 0, 2**35),
        (5, 1, 0),
        (5, 4000, 2**39),
        (5.001, 1, 5),
        (5.001, 1, 6),
    ]
    headers_ddl = "headers array<struct<key: string, value: binary>>"
    schema = (
        f"timestamp timestamp, partition int, offset long, value binary, {headers_ddl}"
    )
    records = [
        (timestamp_at(seconds), *position, str(n).encode(), None)
        for n, (seconds, *position) in enumerate(positions)
    ]
    messages_df = from_kafka_records(make_df(spark, schema, reversed(records))).orderBy(
        "msg_id", "row_pos"
    )
    assert messages_df.select("value", "ts").collect() == [
        (str(n), epoch_ms_at(position[0])) for n, position in enumerate(positions)
    ]


def test_relay_delivers_all_topic_messages_to_each_subscribed_job(spark):
    input_dir = data_dir("sf0.001")
    statements = {
        name: statement for name, (_, statement) in queries_with_sql().items()
    }

    def fetch_scalar(expression: str, query_name: str, condition: str = "true") -> int:
        return (
            connect_duckdb(input_dir)
            .sql(
                f"SELECT {expression} FROM ({statements[query_name]}) WHERE {condition}"
            )
            .fetchall()[0][0]
        )

    def count_forwarded(table: str) -> int:
        return fetch_scalar(
            "sum(images)", "change_audit", f"forwarded AND table_name = '{table}'"
        )

    sales_count = fetch_scalar("count(*)", "changes_to_sale_detail_stream")
    expected = [
        (
            "daily_active",
            "startup",
            fetch_scalar("count(*)", "startup_decode"),
            fetch_scalar("sum(devices)", "raw_logs_to_dau_stream"),
        ),
        (
            "coupon_alerts",
            "event",
            fetch_scalar("count(*)", "event_decode"),
            fetch_scalar("count(*)", "raw_logs_to_alerts_stream"),
        ),
        (
            "orders",
            "order_info",
            count_forwarded("order_info"),
            fetch_scalar("sum(order_count)", "changes_to_revenue_stream"),
        ),
        *[
            ("sale_details", topic, count_forwarded(topic), sales_count)
            for topic in ("order_info", "order_detail", "user_info")
        ],
    ]
    assert_rows_equal(live_topic_relay(spark, input_dir), expected)


def test_topic_backlog_is_read_with_configured_parallelism(spark, tmp_path):
    session = create_session_with_conf(spark, {"spark.sql.files.openCostInBytes": 1})
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    partition_sizes = []

    def record_partition_sizes(batch_df, batch):
        partition_sizes.extend(
            count
            for _, count in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )

    with Job(
        session,
        None,
        str(tmp_path / "store"),
        str(tmp_path / "progress"),
        partitions=num_partitions,
    ) as job:
        backlog_df = make_df(
            session, MESSAGE_SCHEMA, [("events", n, 0, n, "{}") for n in range(2000)]
        )
        job.topics.publish(backlog_df.coalesce(1), "backlog")
        job.start("events", job.listen("events"), record_partition_sizes)
    assert sum(partition_sizes) == 2000 and len(partition_sizes) >= num_partitions
