"""Explicit schemas for all inputs. Schema inference is never used."""

from collections.abc import Iterable

# String fields of the five message types.
STARTUP_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "log_type", "vs")
EVENT_FIELDS = (
    "mid",
    "uid",
    "appid",
    "area",
    "os",
    "ch",
    "log_type",
    "evid",
    "pgid",
    "npgid",
    "itemid",
)
ORDER_FIELDS = (
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
)
LINE_FIELDS = (
    "id",
    "order_id",
    "sku_name",
    "sku_id",
    "order_price",
    "img_url",
    "sku_num",
)
USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")

# App log topics and their fields.
STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"
LOG_FIELDS = {STARTUP_TOPIC: STARTUP_FIELDS, EVENT_TOPIC: EVENT_FIELDS}

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL declaring a string column for each name."""
    return ", ".join(f"{name} string" for name in names)


_ENVELOPE_DDL = "msg_id bigint, arrival_ts timestamp"

MESSAGE_SCHEMAS = {
    "startup_log": f"{_ENVELOPE_DDL}, {string_columns_ddl(STARTUP_FIELDS)}, ts bigint",
    "event_log": f"{_ENVELOPE_DDL}, {string_columns_ddl(EVENT_FIELDS)}, ts bigint",
    "order_info": f"{_ENVELOPE_DDL}, {string_columns_ddl(ORDER_FIELDS)}",
    "order_detail": f"{_ENVELOPE_DDL}, {string_columns_ddl(LINE_FIELDS)}",
    "user_info": f"{_ENVELOPE_DDL}, {string_columns_ddl(USER_FIELDS)}",
}

INPUT_SCHEMAS = {
    **MESSAGE_SCHEMAS,
    "collector_log": "request_id bigint, arrival_ts timestamp, body string",
    "change_log": (
        "seq bigint, ts bigint, db_name string, table_name string, entry_type string, op string, "
        "row_images array<array<struct<name:string,value:string>>>"
    ),
    "search_requests": "request_id bigint, dt string, keyword string, startpage int, page_size int",
    "search_words": "word string",
    "device_reviews": "review_id bigint, mid string, reviewed_ts timestamp, is_abuse boolean",
}
