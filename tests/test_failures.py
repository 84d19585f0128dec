"""Recovery tests for streaming jobs that fail after a table write but before Spark commits the micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql, queries_with_sql
from tillflow.sources.tables import Table
from tillflow.streaming.job import Job

STREAM_NAMES = [
    "changes_to_sale_detail_stream",
    "search_terms_stream",
    "payment_timeouts_stream",
    "provisional_alerts_stream",
    "coupon_alerts_stream",
    "expired_orders_stream",
    "event_dedup_stream",
    "device_sessions_stream",
    "trending_items_stream",
]


@pytest.fixture(scope="module")
def failed_sessions():
    """Inject a failure after each table's first append and restart the job. Yield the list of affected sessions."""
    original_append = Table.append
    original_run = Job.run
    failed_tables, sessions = set(), []

    def append_then_fail(table: Table, *args, **kwargs) -> int:
        written = original_append(table, *args, **kwargs)
        if table.folder.path not in failed_tables:
            failed_tables.add(table.folder.path)
            raise OSError("made-up failure")
        return written

    def run_with_retries(job: Job, *args, **kwargs) -> None:
        while True:
            try:
                return original_run(job, *args, **kwargs)
            except StreamingQueryException as error:
                assert "made-up failure" in str(error)
                sessions.append(job.spark)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "append", append_then_fail)
        patch.setattr(Job, "run", run_with_retries)
        yield sessions


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, request, failed_sessions, for_each_name, awkward, name
):
    def check(name: str) -> None:
        session, (query, statement) = spark.newSession(), queries_with_sql()[name]
        assert_matches_sql(query(session, awkward), statement, awkward)
        assert session in failed_sessions

    for_each_name(request.node, check)
