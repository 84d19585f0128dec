"""Detect orders that are still unpaid at their payment deadline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.operators.changes import SHOP_DATABASE, order_changes, payment_timeouts
from tillflow.session import cached, run_concurrently
from tillflow.sources.files import Folder
from tillflow.sources.ranges import Ranges
from tillflow.streaming.job import Job


def keep_payment_timeouts(
    job: Job, entries: DataFrame, database: str = SHOP_DATABASE
) -> None:
    """Maintain a table of orders that were unpaid at their deadline, with their latest status.

    The current time is the latest statement time in the change log. Each batch re-evaluates the orders that
    changed or whose deadline just passed, using their full change history. An on-time payment therefore
    retracts the timeout, however late it is delivered.
    """
    history_table = layouts.ORDER_CHANGES.at(job.store)
    deadline_table = layouts.PAYMENT_DEADLINES.at(job.store)
    timeout_table = layouts.PAYMENT_TIMEOUTS.at(job.store)

    def update_timeouts(batch_df: DataFrame, batch: str) -> None:
        previous_ms, current_ms = job.step(
            "change_clock", batch, batch_df.agg(F.max("ts")).first()[0]
        )
        with cached(order_changes(batch_df, database)) as changes:
            run_concurrently(
                job.spark,
                lambda: history_table.upsert(changes, batch),
                lambda: deadline_table.append(
                    changes.filter(F.col("expire_ms") >= current_ms), batch
                ),
            )
            expired = deadline_table.read(
                Ranges("expire_ms", [(previous_ms, current_ms - 1)])
            )
            with cached(
                changes.select("id").union(expired.select("id")).distinct()
            ) as order_ids:
                revision = F.lit(timeout_table.last_write() + 1)
                timeouts = payment_timeouts(
                    history_table.matching(order_ids), current_ms
                ).withColumn("stands", F.lit(True))
                retractions = (
                    timeout_table.matching(order_ids)
                    .filter("stands")
                    .withColumn("stands", F.lit(False))
                )
                updates = timeouts.unionByName(retractions, allowMissingColumns=True)
                timeout_table.upsert(updates.withColumn("revision", revision), batch)

    job.start("payment_timeouts", entries, update_timeouts)


def read_payment_timeouts(store: Folder) -> DataFrame:
    """Return the timeouts written by ``keep_payment_timeouts``, excluding retracted ones."""
    return (
        layouts.PAYMENT_TIMEOUTS.at(store)
        .read()
        .filter("stands")
        .drop("revision", "stands")
    )
