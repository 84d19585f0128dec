"""Message validation rules and rejection reasons."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import parse_amount
from tillflow.functions.people import mask_phone
from tillflow.functions.times import SECOND_MS, arrival_ms, is_time_text

# Allowed lateness for log messages in the streaming jobs, measured from event time.
LATE_AFTER_SECONDS = 600


def _is_valid_amount(text: Column) -> Column:
    return parse_amount(text).isNotNull()


# (rejection reason, column, predicate) rules per source. Only the first failure is reported.
VALIDATION_RULES: dict[str, tuple[tuple[str, str, Callable[[Column], Column]], ...]] = {
    "startup_log": (("no_mid", "mid", F.isnotnull),),
    "event_log": (("no_mid", "mid", F.isnotnull),),
    "order_info": (
        ("no_id", "id", F.isnotnull),
        ("bad_time", "create_time", is_time_text),
        ("bad_amount", "total_amount", _is_valid_amount),
    ),
    "order_detail": (
        ("no_id", "id", F.isnotnull),
        ("no_order_id", "order_id", F.isnotnull),
        ("bad_amount", "order_price", _is_valid_amount),
    ),
    "user_info": (("no_id", "id", F.isnotnull),),
}


def reject_reason(source: str) -> Column:
    """Return the reason for the first validation rule a message fails, or null if it is valid."""
    return F.coalesce(
        *[
            F.when(~predicate(F.col(column)), reason)
            for reason, column, predicate in VALIDATION_RULES[source]
        ]
    )


def filter_valid(messages: DataFrame, source: str) -> DataFrame:
    """Return the messages that pass all validation rules for their source."""
    for _, column, predicate in VALIDATION_RULES[source]:
        messages = messages.filter(predicate(F.col(column)))
    return messages


def filter_rejected(messages: DataFrame, source: str) -> DataFrame:
    """Return the messages that fail validation, unchanged except for an added ``reason`` column."""
    return messages.withColumn("reason", reject_reason(source)).filter(
        F.col("reason").isNotNull()
    )


def build_quarantine_records(messages: DataFrame, source: str) -> DataFrame:
    """Return rejected messages with phone numbers masked, safe to store alongside the serving tables."""
    rejected = filter_rejected(messages, source)
    if "consignee_tel" in rejected.columns:
        return rejected.withColumn("consignee_tel", mask_phone(F.col("consignee_tel")))
    return rejected


def arrival_lag_ms() -> Column:
    """Return the lag from a log message's event time (``ts``) to topic arrival. Clock skew can make it negative."""
    return arrival_ms() - F.col("ts")


def is_late(late_after_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Check whether a log message exceeds the streaming jobs' allowed lateness. Depends only on the message."""
    return arrival_lag_ms() > late_after_seconds * SECOND_MS
