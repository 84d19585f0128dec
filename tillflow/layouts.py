"""Layouts of all tables written by the jobs. ``LAYOUT.at(store)`` opens a table under a store directory."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions.tokens import tokenize
from tillflow.operators.activity import first_dates
from tillflow.operators.keyed import first_per_key
from tillflow.operators.sales import token_counts
from tillflow.schemas import (
    AMOUNT_TYPE,
    INPUT_SCHEMAS,
    LOG_FIELDS,
    ORDER_FIELDS,
    STARTUP_FIELDS,
    TOTAL_TYPE,
    USER_FIELDS,
    string_columns_ddl,
)
from tillflow.sources.keyed_tables import DerivedTable, KeyedLayout, RunningAggregate
from tillflow.sources.tables import FamilyLayout, Layout

_VERSION = "msg_id bigint, row_pos int"
_VERSION_STRUCT = "struct<msg_id:bigint,row_pos:int>"


def quarantine(job: str, source: str) -> Layout:
    """Return the layout for input rows rejected by a job, with the rejection reason."""
    return Layout(
        f"quarantine/{job}/{source}", f"{INPUT_SCHEMAS[source]}, reason string"
    )


def _to_ddl(columns: StructType) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in columns
    )


def out_of_order(stage: str, columns: StructType) -> Layout:
    """Return the quarantine layout for messages that reached a stage too far out of arrival order."""
    return Layout(
        f"quarantine/{stage}/out_of_order", f"{_to_ddl(columns)}, reason string"
    )


def intake(stage: str, columns: StructType, time: str) -> Layout:
    """Return the layout for messages ingested by a job's first stage, with the clock's limit and horizon."""
    return Layout(
        f"intake/{stage}",
        f"{_to_ddl(columns)}, limit_ms bigint, horizon_ms bigint",
        ranged=(time,),
    )


def accepted_messages(source: str) -> Layout:
    """Return the layout for raw input rows that passed validation."""
    return Layout(f"accepted/{source}", INPUT_SCHEMAS[source])


def decoded_logs(topic: str) -> Layout:
    """Return the layout for the parsed, typed records of a log topic."""
    fields = string_columns_ddl(LOG_FIELDS[topic])
    return Layout(
        f"decoded/{topic}",
        f"request_id bigint, {fields}, log_date date, log_hour string, ts bigint",
    )


def model_quality(model: str) -> Layout:
    """Return the layout for the holdout metrics of a model and its baseline."""
    return Layout(
        f"models/{model}/quality",
        "measure string, predictor string, value double",
        format="json",
    )


# Raw feeds

ARCHIVE = FamilyLayout(
    "archive", "value string, log_date date", format="text", split_by="log_date"
)
FORWARDED_ENTRIES = Layout("forwarded_entries", "msg_id bigint", ranged=("msg_id",))
TOPIC_TRAFFIC = Layout(
    "topic_traffic", "topic string, messages bigint, first_ts bigint, last_ts bigint"
)

# Devices

FIRST_DAYS = KeyedLayout(
    "first_days",
    "mid string, first_date date",
    key=("mid",),
    version=("first_date",),
    pick=first_per_key,
    tally=RunningAggregate(
        "first_date date",
        "devices bigint",
        lambda df: df.withColumn("devices", F.lit(1)),
    ),
)
DAILY_ACTIVE = KeyedLayout(
    "daily_active",
    f"log_date date, {string_columns_ddl(STARTUP_FIELDS)}, log_hour string, ts bigint, msg_id bigint",
    day="log_date",
    key=("mid", "log_date"),
    version=("ts", "msg_id"),
    pick=first_per_key,
    ranged=("log_date",),
    followers=(DerivedTable(FIRST_DAYS, first_dates),),
)
DAILY_ACTIVE_INTAKE = Layout(
    "daily_active_intake", "batch string, received bigint, unseen bigint, stored bigint"
)
DEVICES = KeyedLayout(
    "devices",
    "mid string, first_date date, first_ts bigint, uid string, area string, os string, ch string, vs string, "
    "msg_id bigint",
    key=("mid",),
    version=("first_ts", "msg_id"),
    pick=first_per_key,
)
ACTIVITY_ESTIMATES = KeyedLayout(
    "activity_estimates",
    "log_date date, area string, launches bigint, devices bigint, accounts bigint",
    key=("log_date", "area"),
    version=("launches",),
)
DEVICE_SKETCHES = Layout(
    "device_sketches", "log_date date, ch string, launches bigint, sketch binary"
)
SESSIONS = Layout(
    "sessions",
    "mid string, start_ts bigint, end_ts bigint, launches bigint, actions bigint, coupons bigint, end_date date",
    day="end_date",
)

# Events

ACTIONS = Layout(
    "actions",
    "mid string, uid string, evid string, pgid string, npgid string, itemid string, ts bigint, log_date date",
    day="log_date",
)
LATE_EVENTS = Layout("late_events", INPUT_SCHEMAS["event_log"])
TRENDING_ITEMS = Layout(
    "trending_items", "window_end bigint, itemid string, views bigint, pos int"
)
ALERT_INTAKE = Layout(
    "alert_intake", "batch string, received bigint, without_device bigint, late bigint"
)
ALERTS = KeyedLayout(
    "coupon_alerts",
    "alert_id string, mid string, uids array<string>, itemids array<string>, events array<string>, ts bigint, "
    "dt date, event_count bigint",
    day="dt",
    key=("alert_id",),
    version=("ts",),
)
ARRIVED_EVENTS = Layout(
    "arrived_events",
    f"mid string, uid string, evid string, itemid string, ts bigint, {_VERSION}",
    ranged=("ts",),
)
PROVISIONAL_ALERTS = KeyedLayout(
    "provisional_alerts",
    "alert_id string, mid string, raised_ts bigint, ts bigint, uids array<string>, itemids array<string>, "
    "events array<string>, dt date, event_count bigint",
    day="dt",
    key=("alert_id",),
    version=("ts", "event_count", "~raised_ts"),
)

# Accounts

USERS = KeyedLayout(
    "users",
    f"{string_columns_ddl(USER_FIELDS)}, {_VERSION}",
    key=("id",),
    version=("msg_id", "row_pos"),
    ranged=("id",),
)
USER_HISTORY = Layout(
    "user_history",
    "id string, version int, login_name string, user_level string, birthday string, gender string, "
    "from_msg_id bigint, to_msg_id bigint, from_ms bigint, is_current boolean",
)

# Orders

_ORDER_COLUMNS = ", ".join(
    f"{name} {AMOUNT_TYPE if name == 'total_amount' else 'string'}"
    for name in ORDER_FIELDS
)
ORDERS = KeyedLayout(
    "orders",
    f"{_ORDER_COLUMNS}, create_date date, create_hour string, {_VERSION}",
    day="create_date",
    key=("id",),
    version=("msg_id", "row_pos"),
    day_can_change=True,
    ranged=("id", "create_date"),
)
# Bitwise complement (~) reverses the sort order, so ties go to the highest msg_id and row_pos.
FIRST_ORDERS = KeyedLayout(
    "first_orders",
    f"user_id string, order_id string, create_time string, dt date, total_amount {AMOUNT_TYPE}, province_id string, "
    f"{_VERSION}",
    key=("user_id",),
    version=("create_time", "order_id", "~msg_id", "~row_pos"),
    pick=first_per_key,
)
COUNTED_ORDERS = KeyedLayout(
    "counted_orders",
    f"id string, create_date date, create_hour string, payment_way string, total_amount {AMOUNT_TYPE}, {_VERSION}",
    key=("id",),
    version=("msg_id", "row_pos"),
    ranged=("id",),
    tally=RunningAggregate(
        "create_date date, create_hour string, payment_way string",
        f"order_count bigint, order_amount {TOTAL_TYPE}",
        lambda orders: orders.withColumns(
            {"order_count": F.lit(1), "order_amount": F.col("total_amount")}
        ),
    ),
)
ORDER_MIRROR = KeyedLayout(
    "order_mirror",
    f"id string, user_id string, order_status string, total_amount {AMOUNT_TYPE}, create_time string, "
    "operate_time string, tracking_no string, seq bigint, row_pos int, op string",
    key=("id",),
    version=("seq", "row_pos"),
)
ORDER_CHANGES = KeyedLayout(
    "order_changes",
    "id string, seq bigint, row_pos int, ts bigint, op string, user_id string, order_status string, expire_ms bigint",
    key=("id", "seq", "row_pos"),
    version=("ts",),
    ranged=("id",),
)
PAYMENT_DEADLINES = Layout(
    "payment_deadlines", "id string, expire_ms bigint", ranged=("expire_ms",)
)
PAYMENT_TIMEOUTS = KeyedLayout(
    "payment_timeouts",
    "id string, user_id string, expire_ms bigint, last_status string, revision bigint, stands boolean",
    key=("id",),
    version=("revision", "stands"),
    ranged=("id",),
)
LINE_DOCUMENTS = KeyedLayout(
    "line_documents",
    f"msg_id bigint, id string, order_id string, sku_id string, sku_name string, order_price {AMOUNT_TYPE}, "
    "sku_num int, img_url string, document_key string",
    key=("document_key",),
    version=("msg_id",),
)

# Sales

# Index of the dates on which each account has or had sales, so an account update scans only those dates.
BUYER_DAYS = KeyedLayout(
    "buyer_days",
    "user_id string, dt date",
    key=("user_id", "dt"),
    version=("dt",),
    ranged=("user_id",),
)
SALE_DETAILS = KeyedLayout(
    "sale_details",
    "order_detail_id string, order_id string, order_status string, create_time string, user_id string, "
    f"sku_id string, user_gender string, user_age int, user_level string, sku_price {AMOUNT_TYPE}, sku_name string, "
    "sku_tokens array<string>, dt date, "
    f"line_version {_VERSION_STRUCT}, header_version {_VERSION_STRUCT}, user_version {_VERSION_STRUCT}",
    day="dt",
    key=("order_detail_id",),
    version=("line_version", "header_version", "user_version"),
    day_can_change=True,
    ranged=("order_detail_id", "dt"),
    computed={"sku_tokens": lambda: tokenize(F.col("sku_name"))},
    tally=RunningAggregate(
        "dt date, token string", "sales bigint, occurrences bigint", token_counts
    ),
    followers=(
        DerivedTable(
            BUYER_DAYS, lambda sales: sales.select("user_id", "dt").dropna().distinct()
        ),
    ),
)
WAITING_HEADERS = Layout(
    "waiting_headers",
    "order_id string, order_status string, create_time string, user_id string, dt date, "
    f"header_version {_VERSION_STRUCT}, arrival_ms bigint",
    ranged=("arrival_ms",),
)
WAITING_LINES = Layout(
    "waiting_lines",
    f"order_id string, order_detail_id string, sku_id string, sku_name string, sku_price {AMOUNT_TYPE}, "
    f"line_version {_VERSION_STRUCT}, arrival_ms bigint",
    ranged=("arrival_ms",),
)
BUYER_PRODUCTS = Layout(
    "buyer_products",
    "dt date, user_id string, sku_id string, user_gender string, user_age int, user_level string, sku_name string, "
    f"order_price {AMOUNT_TYPE}, sku_num bigint, order_count bigint, order_amount {TOTAL_TYPE}",
    day="dt",
)
EXPIRED_MESSAGES = Layout(
    "expired_messages",
    "side string, msg_id bigint, order_id string, order_detail_id string, expired_ms bigint",
)
SALE_TOKENS = Layout(
    "sale_tokens",
    "order_detail_id string, order_id string, order_status string, create_time string, user_id string, "
    f"sku_id string, sku_price {AMOUNT_TYPE}, sku_name string, sku_tokens array<string>, dt date",
    day="dt",
)

# Model artifacts and predictions

LEARNED_WORDS = Layout(
    "models/learned_words", "word string, occurrences bigint, entropy double"
)
SEGMENT_CENTRES = Layout(
    "models/buyer_segments",
    "segment int, centre array<double>, means array<double>, deviations array<double>",
)
BUYER_SEGMENTS = Layout("buyer_segments", "user_id string, segment int")
ABUSE_SCORES = Layout("abuse_scores", "mid string, score double")
RETURN_CHANCES = Layout("return_chances", "mid string, p_return double")
LAUNCH_FORECAST = Layout(
    "launch_forecast", "area string, log_date date, log_hour string, forecast double"
)
RECOMMENDATIONS = Layout(
    "recommendations", "user_id string, pos int, sku_id string, score double"
)

# Published query results, one JSON document per line

TILE_ANSWERS = FamilyLayout(
    "answers/totals", "value string, dt date", format="text", split_by="dt"
)
HOURLY_ANSWERS = Layout("answers/hours", "value string", format="text")
SEARCH_ANSWERS = Layout("answers/search", "value string", format="text")
