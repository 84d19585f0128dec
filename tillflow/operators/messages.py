"""Decoding of a topic's JSON messages into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_text import parse_object
from tillflow.operators.logs import sent_name
from tillflow.schemas import (
    EVENT_TOPIC,
    LINE_FIELDS,
    LOG_FIELDS,
    ORDER_FIELDS,
    STARTUP_TOPIC,
    USER_FIELDS,
)

# The topic that carries each source table's messages.
TOPIC_BY_SOURCE = {
    "startup_log": STARTUP_TOPIC,
    "event_log": EVENT_TOPIC,
    "order_info": "order_info",
    "order_detail": "order_detail",
    "user_info": "user_info",
}
_FIELDS_BY_SOURCE = {
    **LOG_FIELDS,
    "order_info": ORDER_FIELDS,
    "order_detail": LINE_FIELDS,
    "user_info": USER_FIELDS,
}


def decode(messages: DataFrame, source: str) -> DataFrame:
    """Parse a topic's messages into the columns of the input table ``source``, keeping the other envelope columns.

    A malformed message yields all-null payload fields, so the source's validation rules reject it.
    """
    topic = TOPIC_BY_SOURCE[source]
    fields = _FIELDS_BY_SOURCE[topic]
    record = F.col("record")
    event_time_columns = (
        [F.coalesce(record["ts"].try_cast("long"), "ts").alias("ts")]
        if topic in LOG_FIELDS
        else []
    )
    return messages.withColumn(
        "record", parse_object(F.col("value"), [*map(sent_name, fields), "ts"])
    ).select(
        "msg_id",
        F.timestamp_millis("ts").alias("arrival_ts"),
        *[record[sent_name(name)].alias(name) for name in fields],
        *event_time_columns,
        *[
            name
            for name in messages.columns
            if name not in ("msg_id", "ts", "value", "topic")
        ],
    )
