"""Streaming job tests covering restarts, failures and clock skew. All orders and phone numbers are synthetic."""

import os
import time
from datetime import date
from decimal import Decimal
from threading import Thread

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.messages import (
    make_cdc_entry,
    make_coupon_claim,
    header,
    line,
    make_log_message,
    message,
)
from tests.support import (
    START_MS,
    assert_rows_equal,
    append_input_files,
    make_input_df,
    epoch_ms_at,
    create_session_with_conf,
)
from tillflow import layouts
from tillflow.batch.answers import daily_totals
from tillflow.batch.backfill import backfill_dashboard_tables
from tillflow.batch.repair import merge_startups
from tillflow.operators.coupons import CouponRule
from tillflow.plans.common import AGE_REFERENCE_DATE, SALE_INPUTS
from tillflow.plans.sales import expired_orders_stream, sale_detail_stream
from tillflow.session import RECOMMENDED_SETTINGS, REPLAY_MIN_BATCHES, session_settings
from tillflow.sources.files import Folder
from tillflow.sources.topics import FolderTopics
from tillflow.streaming.activity import (
    keep_daily_active,
    keep_device_registry,
    keep_sessions,
)
from tillflow.streaming.alerts import keep_coupon_alerts, keep_provisional_alerts
from tillflow.streaming.events import keep_distinct_actions
from tillflow.streaming.expiry import keep_expired_messages
from tillflow.streaming.flows import changes_to_sale_details
from tillflow.streaming.job import Job
from tillflow.streaming.orders import (
    hourly_revenue,
    keep_hourly_revenue,
    keep_orders,
    keep_users,
)
from tillflow.streaming.payments import keep_payment_timeouts, read_payment_timeouts
from tillflow.streaming.replay import replay
from tillflow.streaming.sales import keep_sale_details


def read_out_of_order_rows(store: Folder, stage: str) -> list:
    return (
        layouts.out_of_order(stage, StructType.fromDDL("arrival_ms bigint"))
        .at(store)
        .read()
        .collect()
    )


@pytest.fixture
def new_job(spark, store, tmp_path):
    return lambda checkpoint="progress", **options: Job(
        spark, str(tmp_path), store.path, str(tmp_path / checkpoint), **options
    )


@pytest.fixture
def run(new_job, tmp_path):
    """Return a helper that appends input rows, restarts a job from its checkpoints and waits for it to catch up."""

    def run_once(pipeline, *args, final=False, checkpoint="progress", **tables):
        append_input_files(tmp_path, **tables)
        with new_job(checkpoint, final=final) as job:
            pipeline(job, *map(job.stream, tables), *args)

    return run_once


def test_daily_active_keeps_earliest_startup_and_records_stage_counts(run, store):
    run(
        keep_daily_active,
        None,
        True,
        startup_log=[
            make_log_message(50),
            make_log_message(20),
            make_log_message(5, mid=None),
        ],
    )
    run(
        keep_daily_active,
        None,
        True,
        startup_log=[make_log_message(10, arrival=900_000), make_log_message(86_400)],
    )
    assert_rows_equal(
        layouts.DAILY_ACTIVE.at(store).read().select("ts"),
        [(epoch_ms_at(10),), (epoch_ms_at(86_400),)],
    )
    assert_rows_equal(
        layouts.DAILY_ACTIVE_INTAKE.at(store).read().drop("batch"),
        [(3, 2, 1), (2, 1, 1)],
    )
    assert_rows_equal(
        layouts.quarantine("daily_active", "startup_log")
        .at(store)
        .read()
        .select("ts", "reason"),
        [(epoch_ms_at(5), "no_mid")],
    )


def test_invalid_order_update_is_quarantined_and_phone_numbers_are_masked(run, store):
    run(keep_orders, order_info=[header("1", 0, consignee_tel="10000001234")])
    run(
        keep_orders,
        order_info=[header("1", 1, consignee_tel="10000001234", total_amount="n/a")],
    )
    valid_df = layouts.ORDERS.at(store).read().select("total_amount", "consignee_tel")
    quarantined_df = (
        layouts.quarantine("orders", "order_info")
        .at(store)
        .read()
        .select("reason", "consignee_tel")
    )
    assert (valid_df.collect(), quarantined_df.collect()) == (
        [(Decimal(10), "100****1234")],
        [("bad_amount", "100****1234")],
    )


def test_batches_from_new_checkpoint_are_not_skipped_as_duplicates(run, store):
    run(keep_users, user_info=[message(0, id="1")])
    run(keep_users, user_info=[message(1, id="2")], checkpoint="other")
    assert layouts.USERS.at(store).read().count() == 2


@pytest.mark.parametrize("failing_step", ["_tally", "commit=", "_head"])
def test_revenue_is_counted_exactly_once_after_write_failure(
    run, store, monkeypatch, failing_step
):
    run(
        keep_hourly_revenue,
        order_info=[
            header("1", 0, payment_way="card"),
            header("2", 0, payment_way="cash"),
        ],
    )
    original_move_to = Folder.move_to

    def move_then_fail(folder, target):
        original_move_to(folder, target)
        if f"/{failing_step}" in target.path:
            raise OSError("lost the cluster")

    changes = [
        header("1", 1, total_amount="7"),
        header("2", 1, total_amount="99", msg_id=1),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "move_to", move_then_fail)
        run(keep_hourly_revenue, order_info=changes)
    run(keep_hourly_revenue, order_info=[])
    totals_df = hourly_revenue(store).select(
        "payment_way", "order_count", "order_amount"
    )
    assert_rows_equal(totals_df, [(None, 1, Decimal(7)), ("cash", 1, Decimal(10))])


def test_open_windows_survive_restart_and_clock_skew_and_close_on_heartbeat(
    run, new_job, store
):
    alerts_table = layouts.ALERTS.at(store)
    run(
        keep_coupon_alerts,
        event_log=[
            make_coupon_claim("1", 1),
            make_coupon_claim("2", 61),
            make_coupon_claim("9", 10**9, arrival=62),
            make_log_message(62, mid=None),
        ],
    )
    run(
        keep_coupon_alerts,
        event_log=[
            make_coupon_claim("3", 121, arrival=721),
            make_log_message(100, arrival=722, evid="clickItem"),
        ],
    )
    assert alerts_table.read().count() == 0
    new_job().clock.advance(epoch_ms_at(2000))
    run(keep_coupon_alerts, event_log=[])
    assert_rows_equal(
        alerts_table.read().select("ts", "uids"),
        [(epoch_ms_at(end), ["1", "2", "3"]) for end in (175, 235, 295, 300)],
    )
    assert_rows_equal(
        layouts.ALERT_INTAKE.at(store).read().drop("batch"), [(4, 1, 0), (2, 0, 1)]
    )


def test_join_state_survives_restart_and_late_user_enriches_sales(spark, run, store):
    def run_batch(headers, lines, users):
        run(
            keep_sale_details,
            date(2024, 2, 1),
            order_info=headers,
            order_detail=lines,
            user_info=users,
        )

    with session_settings(
        spark,
        {
            key: value
            for key, value in RECOMMENDED_SETTINGS.items()
            if "stateStore" in key
        },
    ):
        run_batch(
            [header("1", 0, user_id="u")],
            [
                line("same batch", "1", 0),
                line("early", "2", 0),
                line("bad", "1", 0, ""),
            ],
            [],
        )
        later_lines = [
            line("just in time", "1", 300.0009),
            line("too late", "1", 300.001),
        ]
        run_batch(
            [header("2", 100)],
            later_lines,
            [message(200, id="u", gender="F", birthday="2000-01-01")],
        )
    assert_rows_equal(
        layouts.SALE_DETAILS.at(store)
        .read()
        .select("order_detail_id", "user_gender", "user_age"),
        [("same batch", "F", 24), ("just in time", "F", 24), ("early", None, 0)],
    )
    assert_rows_equal(
        layouts.quarantine("sale_details", "order_detail")
        .at(store)
        .read()
        .select("id", "reason"),
        [("bad", "bad_amount")],
    )


def test_new_line_does_not_extend_timeout_of_buffered_line(run, store):
    run(
        keep_expired_messages,
        order_info=[header("alone", 0)],
        order_detail=[line("a", "1", 0), line("b", "1", 200)],
    )
    run(
        keep_expired_messages,
        order_info=[header("1", 500)],
        order_detail=[],
        final=True,
    )
    expired_df = layouts.EXPIRED_MESSAGES.at(store).read().drop("msg_id")
    assert_rows_equal(
        expired_df,
        [
            ("header", "alone", None, epoch_ms_at(300)),
            ("line", "1", "a", epoch_ms_at(300)),
        ],
    )


def test_skewed_order_key_does_not_cause_join_explosion(spark, tmp_path):
    indices = range(30_000)
    headers = [header("1", n / 100, order_status=str(n)) for n in indices]
    lines = [line(str(n), "1", (n - 1) / 100 - 300) for n in indices]
    input_dir = append_input_files(
        tmp_path, order_info=headers, order_detail=lines, user_info=[]
    )
    sales_df = sale_detail_stream(spark, input_dir).select(
        "order_detail_id", "order_status"
    )
    assert_rows_equal(sales_df, [(str(n), str(n - 1)) for n in indices[1:]])
    expired_df = expired_orders_stream(spark, input_dir).select("side", "msg_id")
    assert_rows_equal(
        expired_df, [("line", lines[0]["msg_id"]), ("header", headers[-1]["msg_id"])]
    )


def test_buffered_messages_expire_and_out_of_order_message_is_joined_and_quarantined(
    run, store
):
    def ingest_order(order_id, offset):
        inputs = {
            "order_info": [header(order_id, offset)],
            "order_detail": [line(order_id, order_id, offset)],
        }
        run(keep_sale_details, None, AGE_REFERENCE_DATE, **inputs)

    ingest_order("old", 0)
    ingest_order("new", 361)
    ingest_order("behind", 261)
    assert_rows_equal(
        layouts.SALE_DETAILS.at(store).read().select("order_id"),
        [("old",), ("new",), ("behind",)],
    )
    for buffer_layout in (layouts.WAITING_HEADERS, layouts.WAITING_LINES):
        assert_rows_equal(
            buffer_layout.at(store).read().select("order_id"), [("new",), ("behind",)]
        )
    for stage in ("sale_headers", "sale_lines"):
        assert read_out_of_order_rows(store, stage) == [
            (epoch_ms_at(261), "out_of_order")
        ]


def test_running_job_updates_buyer_attributes_and_token_counts(
    new_job, store, tmp_path
):
    sales_table = layouts.SALE_DETAILS.at(store)
    append_input_files(tmp_path, order_info=[], order_detail=[], user_info=[])
    with new_job(interval="100 milliseconds") as job:

        def ingest_and_get_genders(**tables):
            append_input_files(tmp_path, **tables)
            job.catch_up()
            return dict(
                sales_table.read().select("order_detail_id", "user_gender").collect()
            )

        keep_sale_details(job, *map(job.stream, SALE_INPUTS), AGE_REFERENCE_DATE)
        order_line = line("a", "1", 0) | {"sku_name": "Red red 茶"}
        assert ingest_and_get_genders(
            order_info=[header("1", 0, user_id="u")], order_detail=[order_line]
        ) == {"a": None}
        assert_rows_equal(
            sales_table.tallies().drop("dt"),
            [("red", 1, 2), ("茶", 1, 1), (None, 1, 3)],
        )
        assert ingest_and_get_genders(user_info=[message(1, id="u", gender="F")]) == {
            "a": "F"
        }
        next_day_header = header("1", 2, user_id="u", create_time="2024-01-02 00:00:00")
        updated_lines = [line("a", "1", 2) | {"sku_name": "茶"}, line("b", "1", 2)]
        changes = {
            "order_info": [next_day_header],
            "order_detail": updated_lines,
            "user_info": [message(2, id="u", gender="M")],
        }
        assert ingest_and_get_genders(**changes) == {"a": "M", "b": "M"}
        job.stop()
    assert_rows_equal(
        sales_table.tallies(),
        [(date(2024, 1, 2), "茶", 1, 1), (date(2024, 1, 2), None, 2, 1)],
    )


def test_cdc_pipeline_drops_no_rows_when_statement_timestamps_decrease(run, store):
    def make_order_entry(order_id, offset):
        return make_cdc_entry(
            "order_info",
            offset,
            id=order_id,
            total_amount="1",
            create_time="2024-01-01 00:00:00",
        )

    run(
        changes_to_sale_details,
        AGE_REFERENCE_DATE,
        change_log=[make_order_entry("1", 0), make_order_entry("2", 900_000)],
    )
    run(
        changes_to_sale_details,
        AGE_REFERENCE_DATE,
        change_log=[
            make_cdc_entry("order_detail", 9, id="a", order_id="1", order_price="1")
        ],
    )
    assert_rows_equal(
        layouts.SALE_DETAILS.at(store).read().select("order_detail_id"), [("a",)]
    )


def test_timeout_is_emitted_after_deadline_and_retracted_by_on_time_payment(run, store):
    unpaid_fields = {"order_status": "1", "expire_time": "2024-01-01 00:15:00"}
    run(
        keep_payment_timeouts,
        change_log=[
            make_cdc_entry("order_info", 0, id=order_id, **unpaid_fields)
            for order_id in "ab"
        ],
    )
    run(keep_payment_timeouts, change_log=[make_cdc_entry("other", 900)])
    assert read_payment_timeouts(store).isEmpty()
    run(keep_payment_timeouts, change_log=[make_cdc_entry("other", 901)])
    assert_rows_equal(
        read_payment_timeouts(store),
        [("a", None, epoch_ms_at(900), "1"), ("b", None, epoch_ms_at(900), "1")],
    )
    payments = [
        make_cdc_entry("order_info", offset, "UPDATE", id=order_id, order_status="2")
        for order_id, offset in (("a", 900), ("b", 901))
    ]
    run(keep_payment_timeouts, change_log=payments)
    assert_rows_equal(
        read_payment_timeouts(store), [("b", None, epoch_ms_at(900), "2")]
    )


def test_message_behind_watermark_is_quarantined(run, store):
    for offset in (1000, 900):
        run(
            keep_distinct_actions,
            0,
            event_log=[make_log_message(offset)],
            final=offset == 900,
        )
    assert_rows_equal(
        layouts.ACTIONS.at(store).read().select("ts"), [(epoch_ms_at(1000),)]
    )
    assert read_out_of_order_rows(store, "action_events") == [
        (epoch_ms_at(900), "out_of_order")
    ]


def test_rate_limited_subscriber_reads_backlog_in_small_batches_without_data_loss(
    spark, new_job, store
):
    # A single write produces three files whose timestamps are hours apart.
    backlog_df = spark.range(3, numPartitions=3).selectExpr(
        "'event' AS topic",
        "id AS msg_id",
        "0 AS row_pos",
        f"{epoch_ms_at(30_000)} - id * 10000000 AS ts",
        "'{}' AS value",
    )
    FolderTopics(store).publish(backlog_df, "backlog")
    with new_job(files_per_batch=1) as job:
        keep_distinct_actions(job, job.subscribe("event_log"))
    assert [
        progress.numInputRows for progress in job.stages["action_events"].recentProgress
    ] == [1, 1, 1]
    with new_job(final=True) as job:
        keep_distinct_actions(job, job.subscribe("event_log"))
    assert layouts.ACTIONS.at(store).read().count() == 3


def test_reads_files_older_than_one_week(run, store, tmp_path):
    run(keep_users, user_info=[message(0, id="1")])
    processed_files = set(tmp_path.glob("user_info.parquet/*"))
    append_input_files(tmp_path, user_info=[message(0, id="2")])
    (backdated_file,) = set(tmp_path.glob("user_info.parquet/*")) - processed_files
    os.utime(backdated_file, (time.time() - 8 * 86_400,) * 2)
    run(keep_users, user_info=[])
    assert layouts.USERS.at(store).read().count() == 2


def test_idle_topic_emits_both_alert_types_without_final_run(new_job, store, tmp_path):
    rule = CouponRule(window_seconds=2, slide_seconds=1)
    append_input_files(
        tmp_path, event_log=[make_coupon_claim(uid, 0.5) for uid in "123"]
    )
    tables = [
        layout.at(store) for layout in (layouts.PROVISIONAL_ALERTS, layouts.ALERTS)
    ]

    def get_latest_window_ends():
        return [table.read().agg({"ts": "max"}).first()[0] for table in tables]

    def stop_when_alerted(job):
        deadline = time.monotonic() + 180
        while (
            get_latest_window_ends() != [epoch_ms_at(2)] * 2
            and time.monotonic() < deadline
        ):
            time.sleep(1)
        job.stop()

    with new_job(interval="500 milliseconds", disorder_seconds=1, partitions=2) as job:
        keep_provisional_alerts(job, job.stream("event_log"), rule)
        keep_coupon_alerts(
            job, job.stream("event_log"), rule, late_after_seconds=1, span_seconds=1
        )
        Thread(target=stop_when_alerted, args=[job]).start()
    assert get_latest_window_ends() == [epoch_ms_at(2)] * 2
    assert_rows_equal(
        tables[0].read().select("raised_ts", "uids"),
        [(epoch_ms_at(1), ["1", "2", "3"])],
    )


def test_alerts_deduplicate_redelivered_messages(run, store):
    claims = [make_coupon_claim(uid, 1) for uid in "123"]
    run(
        keep_coupon_alerts,
        event_log=[*claims, *claims, make_coupon_claim("3", 1)],
        final=True,
    )
    assert {
        len(alert.events) for alert in layouts.ALERTS.at(store).read().collect()
    } == {4}


def test_new_device_counts_are_correct_across_backfill_streaming_and_repair(
    spark, run, store
):
    def get_new_device_counts(day=None):
        return [
            row.value
            for row in daily_totals(store, day)
            .filter("id = 'new_add'")
            .orderBy("dt")
            .collect()
        ]

    day_seconds = 86_400
    history = [
        make_log_message(day_seconds, mid="a"),
        make_log_message(day_seconds, mid="b"),
        make_log_message(2 * day_seconds, mid="b"),
        make_log_message(2 * day_seconds, mid="c"),
    ]
    backfill_dashboard_tables(
        store,
        make_input_df(spark, "startup_log", history),
        make_input_df(spark, "order_info", []),
    )
    run(
        keep_daily_active,
        startup_log=[
            make_log_message(2 * day_seconds, mid="a"),
            make_log_message(2 * day_seconds, mid="d"),
        ],
    )
    run(keep_device_registry, startup_log=[], checkpoint="registry")
    assert get_new_device_counts() == [2, 2]
    merge_startups(
        store, make_input_df(spark, "startup_log", [make_log_message(0, mid="c")])
    )
    assert get_new_device_counts() == [1, 2, 1]
    assert get_new_device_counts(date(2024, 1, 3)) == [1]
    input_files = [
        path
        for path in daily_totals(store, date(2024, 1, 1)).inputFiles()
        if "/_tally/" not in path
    ]
    assert input_files and all("log_date=2024-01-01" in path for path in input_files)


def test_session_continues_across_restart_at_exact_gap_duration(run, store):
    epoch_offset = -START_MS / 1000
    run(
        keep_sessions,
        startup_log=[
            make_log_message(epoch_offset),
            make_log_message(0),
            make_log_message(2400, mid=None),
        ],
        event_log=[make_log_message(2400, mid=None)],
    )
    run(
        keep_sessions,
        startup_log=[],
        event_log=[
            make_coupon_claim("1", 1800, arrival=2400),
            make_log_message(3600.001),
        ],
        final=True,
    )
    assert_rows_equal(
        layouts.SESSIONS.at(store).read().drop("mid", "end_date"),
        [
            (0, 0, 1, 0, 0),
            (epoch_ms_at(0), epoch_ms_at(1800), 1, 1, 1),
            (epoch_ms_at(3600.001), epoch_ms_at(3600.001), 0, 1, 0),
        ],
    )


def test_deduplicates_across_restart_and_stores_late_events_separately(run, store):
    run(
        keep_distinct_actions,
        event_log=[
            make_log_message(0),
            make_log_message(0),
            make_log_message(0.001),
            make_log_message(600, mid=None),
        ],
    )
    run(
        keep_distinct_actions,
        event_log=[make_log_message(0, arrival=600), make_log_message(1, arrival=602)],
        final=True,
    )
    assert_rows_equal(
        layouts.ACTIONS.at(store).read().select("ts"),
        [(epoch_ms_at(0),), (epoch_ms_at(0.001),), (epoch_ms_at(600),)],
    )
    assert_rows_equal(
        layouts.LATE_EVENTS.at(store).read().select("ts"), [(epoch_ms_at(1),)]
    )


def test_final_job_cannot_be_rate_limited_or_resumed(new_job):
    with pytest.raises(ValueError, match="all remaining input"):
        new_job(final=True, files_per_batch=1)
    new_job(final=True)
    with pytest.raises(ValueError, match="closed"):
        new_job()


def test_resume_rejects_changed_window_duration(run):
    run(keep_coupon_alerts, event_log=[])
    with pytest.raises(ValueError, match="cannot resume"):
        run(keep_coupon_alerts, CouponRule(window_seconds=600), event_log=[])


def test_resume_rejects_changed_time_zone(run):
    run(keep_daily_active, "Asia/Shanghai", startup_log=[])
    run(keep_daily_active, "Asia/Shanghai", startup_log=[])
    with pytest.raises(ValueError, match="cannot resume"):
        run(keep_daily_active, startup_log=[])


def test_running_job_picks_up_new_files(new_job, store, tmp_path):
    append_input_files(tmp_path, user_info=[message(0, id="1", user_level="1")])
    with new_job(interval="100 milliseconds", files_per_batch=1) as job:
        keep_users(job, job.stream("user_info"))
        append_input_files(tmp_path, user_info=[message(1, id="1", user_level="2")])
        append_input_files(
            tmp_path, user_info=[message(2, id="1", user_level="old", msg_id=1)]
        )
        job.catch_up()
        job.stop()
    users_table = layouts.USERS.at(store)
    assert (
        users_table.read().select("user_level").collect(),
        users_table.last_write(),
    ) == ([("2",)], 3)


def test_state_is_updated_once_when_writer_reuses_batch(new_job, tmp_path):
    append_input_files(tmp_path, user_info=[message(0, id="1"), message(0, id="2")])
    with new_job() as job:
        counts_df = job.stream("user_info").groupBy("id").count()
        job.start(
            "counts",
            counts_df,
            lambda batch_df, _: batch_df.union(batch_df).collect(),
            mode="update",
        )
    assert job.stages["counts"].recentProgress[0].stateOperators[0].numRowsUpdated == 2


def test_replay_balances_batches_across_partitions_during_burst(spark, tmp_path):
    lines = [line(str(n), "1", min(n, 400)) for n in range(1000)]
    partition_sizes = []

    def record_partition_sizes(batch_df, batch_id):
        partition_sizes.append(
            [
                count
                for _, count in batch_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )

    def start_pipeline(job, messages_df):
        job.start("lines", messages_df, record_partition_sizes)

    replay(
        create_session_with_conf(spark, {REPLAY_MIN_BATCHES: 2}),
        append_input_files(tmp_path, order_detail=lines),
        start_pipeline,
        "order_detail",
    )
    assert len(partition_sizes) == 2 and sum(map(sum, partition_sizes)) == len(lines)
    assert all(max(sizes) < 0.7 * sum(sizes) for sizes in partition_sizes)
