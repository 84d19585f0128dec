"""End-to-end CLI tests, from input tables to printed output."""

import json
import re
from datetime import date

import pytest

from tests.support import assert_rows_equal, data_dir, connect_duckdb, get_final_plan
from tillflow import layouts
from tillflow.batch.answers import hourly_values
from tillflow.cli import build_parser, main
from tillflow.cli.batch import JOBS
from tillflow.cli.streams import STREAMS
from tillflow.plans import activity_sql, coupons_sql, dashboard_sql, search_sql
from tillflow.sources.files import Folder

DAY = "2024-01-15"


@pytest.fixture(scope="module")
def served(tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("served"))
    path_args = ["--input", data_dir("sf0.001"), "--output", output_dir]
    main(["backfill", "dashboard", *path_args])
    for _ in range(2):
        main(["backfill", "sale-details", *path_args, "--ages-on", "2024-02-01"])
    return output_dir


@pytest.fixture
def ask(served, capsys):
    def run(*args: str):
        main(["answer", *args, "--store", served])
        return json.loads(capsys.readouterr().out)

    return run


def _query_expected_rows(
    columns: str, statement: str, clauses: str = ""
) -> list[tuple]:
    return (
        connect_duckdb(data_dir("sf0.001"))
        .sql(f"SELECT {columns} FROM ({statement}) {clauses}")
        .fetchall()
    )


def test_daily_totals_match_sql_and_default_to_zero(ask):
    expected = _query_expected_rows(
        "id, name, value::DOUBLE",
        dashboard_sql.REALTIME_TOTAL,
        f"WHERE dt = '{DAY}' ORDER BY pos",
    )
    assert [
        tuple(metric.values()) for metric in ask("totals", "--date", DAY)
    ] == expected
    assert [metric["value"] for metric in ask("totals", "--date", "2030-01-01")] == [
        0,
        0,
        0,
    ]


def test_hours_returns_requested_and_previous_day(ask):
    response = ask("hours", "--metric", "dau", "--date", DAY)
    for name, day in {"today": DAY, "yesterday": "2024-01-14"}.items():
        assert response[name] == dict(
            _query_expected_rows(
                "log_hour, devices",
                activity_sql.DAU_HOURLY,
                f"WHERE log_date = '{day}'",
            )
        )


def test_hourly_values_prunes_partitions_and_rejects_unknown_metrics(spark, served):
    store = Folder(spark, served)
    day = date.fromisoformat(DAY)
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)PushedFilters",
        get_final_plan(hourly_values(store, "dau", day)),
    )
    assert ">= 2024-01-14" in partition_filters and "<= 2024-01-15" in partition_filters
    with pytest.raises(ValueError, match="unknown metric"):
        hourly_values(store, "visits", day)


def test_search_prints_paginated_sale_records(ask):
    hits = _query_expected_rows(
        "order_detail_id, sku_name",
        search_sql.SEARCH_RELEVANCE,
        f"WHERE dt = '{DAY}' ORDER BY pos",
    )
    response = ask("search", "--date", DAY, "--keyword", "5g 手机", "--size", "2")
    assert response["total"] == len(hits) > 0
    assert [
        (sale["order_detail_id"], sale["sku_name"]) for sale in response["saleList"]
    ] == hits[:2]


def test_alert_stream_consumes_topics_published_by_ingest_stream(
    spark, tmp_path, capsys
):
    topics_dir = str(tmp_path / "feeds")
    store_dir = str(tmp_path / "store")
    main(
        [
            "stream",
            "ingest-logs",
            "--input",
            data_dir("sf0.001"),
            "--output",
            topics_dir,
            "--progress",
            f"{tmp_path}/one",
        ]
    )
    main(
        [
            "stream",
            "coupon-alerts",
            "--topics",
            topics_dir,
            "--output",
            store_dir,
            "--progress",
            f"{tmp_path}/two",
            "--final",
        ]
    )
    for command in ("compact", "superseded"):
        main(["table", command, "coupon_alerts", "--store", store_dir])
    assert len(capsys.readouterr().out.splitlines()) == 1
    alerts_df = layouts.ALERTS.at(Folder(spark, store_dir)).read().drop("event_count")
    assert_rows_equal(
        alerts_df, _query_expected_rows("*", coupons_sql.RAW_LOGS_TO_ALERTS_STREAM)
    )


def test_query_result_is_saved_as_parquet(spark, tmp_path):
    main(
        [
            "query",
            "dau_hourly",
            "--input",
            data_dir("sf0.001"),
            "--save-as",
            f"{tmp_path}/result",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        _query_expected_rows("*", activity_sql.DAU_HOURLY),
    )


DAY_OPTIONS = {
    "--ages-on": ("sale-details", "relay-feeds", "buyer-products"),
    "--cutoff": (
        "coupon-abuse",
        "device-returns",
        "recommendations",
        "launch-forecast",
    ),
}


def _run_job(spark, command: str, *options: str) -> None:
    date_options = [
        f"{option}={DAY}"
        for option, jobs in DAY_OPTIONS.items()
        if command.endswith(jobs)
    ]
    args = build_parser().parse_args([*command.split(), *options, *date_options])
    args.run(spark.newSession(), args)


@pytest.mark.parametrize(
    "name", [f"{group} {name}" for group, (_, jobs) in JOBS.items() for name in jobs]
)
def test_every_batch_job_writes_a_table(
    spark, request, for_each_name, served, tmp_path, name
):
    def check(name: str) -> None:
        store_args = [f"--store={served}"] if name.endswith("deleted-accounts") else []
        _run_job(
            spark,
            name,
            f"--input={data_dir('sf0.001')}",
            f"--output={tmp_path / name}",
            *store_args,
        )
        assert any((tmp_path / name).rglob("commit=*"))

    for_each_name(request.node, check)


@pytest.mark.parametrize("name", STREAMS)
def test_every_streaming_job_starts_with_empty_input(
    spark, request, for_each_name, tmp_path, name
):
    def check(name: str) -> None:
        job_dir = tmp_path / name
        for table in STREAMS[name].inputs:
            (job_dir / f"{table}.parquet").mkdir(parents=True)
        _run_job(
            spark,
            f"stream {name}",
            f"--input={job_dir}",
            f"--output={job_dir}/store",
            f"--progress={job_dir}/progress",
        )
        assert any(job_dir.glob("progress/*/metadata"))

    for_each_name(request.node, check)
