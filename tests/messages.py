"""Factories for synthetic shop feed messages. Times are offsets in seconds from 2024-01-01 UTC."""

from itertools import count

from tests.support import timestamp_at, epoch_ms_at

_MESSAGE_IDS = count(1000)


def make_log_message(
    offset_seconds: float, arrival: float | None = None, **fields
) -> dict:
    return message(
        offset_seconds if arrival is None else arrival,
        **{"mid": "m", "ts": epoch_ms_at(offset_seconds), **fields}
    )


def make_coupon_claim(uid: str, offset_seconds: float, **fields) -> dict:
    return make_log_message(offset_seconds, uid=uid, evid="coupon", **fields)


def message(offset_seconds: float, **fields) -> dict:
    return {
        "msg_id": next(_MESSAGE_IDS),
        "arrival_ts": timestamp_at(offset_seconds),
        **fields,
    }


def header(order: str, offset_seconds: float, **fields) -> dict:
    return message(
        offset_seconds,
        **{
            "id": order,
            "total_amount": "10",
            "create_time": "2024-01-01 00:00:00",
            **fields,
        }
    )


def line(line_id: str, order: str, offset_seconds: float, price: str = "1") -> dict:
    return message(offset_seconds, id=line_id, order_id=order, order_price=price)


def make_cdc_entry(
    table: str, offset_seconds: float, op: str = "INSERT", **fields: str
) -> dict:
    row_image = [{"name": name, "value": value} for name, value in fields.items()]
    metadata = {
        "db_name": "shop",
        "table_name": table,
        "entry_type": "ROWDATA",
        "op": op,
    }
    return {
        "seq": next(_MESSAGE_IDS),
        "ts": epoch_ms_at(offset_seconds),
        **metadata,
        "row_images": [row_image],
    }
