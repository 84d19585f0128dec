"""Small input tables with many edge cases. All values, including phone numbers, are synthetic.

Low-cardinality keys force duplicates and ties, timestamps cluster on window and day boundaries,
clocks are skewed in both directions, and every optional column contains some nulls.
"""

import json
from pathlib import Path
from random import Random

from tests.support import append_input_files, timestamp_at, epoch_ms_at

DAY = 86_400

DEVICES = ["mid_0"] * 6 + ["a", "A", "a ", "", "7", "b", "c", "d", "e", "é", "😀", "～"]
ACCOUNTS = ["7"] * 4 + ["1", "2", "9", "10", "", "a"]
PRODUCTS = ["1"] * 4 + [str(number) for number in range(2, 14)] + [""]
AMOUNTS = ["12.50", "7", "-35.00", "0", "0.1", "999999999999.99", "16", "3.07"] * 3
BAD_AMOUNTS = [
    "n/a",
    "1,280.00",
    "1.",
    ".5",
    "1.234",
    "1e3",
    " 5",
    "5\n",
    "５",
    "1234567890123",
    "+1",
    "",
]
BAD_TIMES = [
    "2024-01-02",
    "2023-02-29 10:00:00",
    "2024-01-02 24:00:00",
    "2024-1-2 10:00:00",
    "2024-01-02 10:00:60",
    "",
]
FAR_TIMES = [
    "1969-12-31 23:59:59",
    "2024-02-29 00:00:00",
    "2024-03-10 02:30:00",
    "1582-10-10 12:00:00",
]
BIRTHDAYS = [
    "2004-02-06",
    "2004-02-07",
    "1994-02-08",
    "1994-02-09",
    "2024-06-01",
    "2026-06-01",
    "2000-02-30",
    "",
    "1970-1-1",
]
NAMES = [
    "蓝牙耳机 5G 手机",
    "5g手机手机",
    "手机 ５Ｇ",
    "机手5G C++入门",
    "T恤 type-c 2.4G 2x4g",
    "手机手机手机壳",
    "蓝牙手机 蓝牙音箱 𠮷野",
    "?!",
    "",
]
WORDS = [
    "手机",
    "手机",
    "蓝牙",
    "蓝牙耳机",
    "C++",
    "t恤",
    "Type-C",
    "2.4G",
    "𠮷野",
    "",
    None,
]
KEYWORDS = [
    "手机",
    "5G 手机 5g",
    "机手",
    "蓝牙",
    "耳机",
    "c++",
    "2.4g",
    ".*",
    "",
    "没有",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    '{"type":"startup"',
    '{"mid":"a"} x',
    '{"mid":"a"}{}',
    "{'mid':'a'}",
]


class _RowGenerator(Random):
    def any_of(self, values: list, null_rate: float = 0.06) -> object:
        return None if self.random() < null_rate else self.choice(values)

    def second(self) -> float:
        base = self.choice([0, 1, 1, 1, 2, 8, 9, 14, 18, 40]) * DAY + self.choice(
            [0, 0, 0, 1800, 3600]
        )
        return (
            base
            + self.choice([-300, -5, 0, 0, 5, 60, 295, 300, 600])
            + self.choice([0, 0, 0, 0.001, -0.001, 2.5])
        )

    def text_time(self) -> str | None:
        return self.any_of(
            [f"{timestamp_at(self.second()):%Y-%m-%d %H:%M:%S}"] * 60
            + BAD_TIMES
            + FAR_TIMES,
            0.02,
        )

    def log_fields(self) -> dict:
        if self.random() < 0.2:
            chain_index = self.randrange(40)
            device = f"far_{chain_index}"
            account = f"far_{chain_index + self.randrange(2)}" if chain_index else "9"
        else:
            device = self.any_of(DEVICES)
            account = self.any_of(ACCOUNTS)
        attributes = {
            name: self.any_of(["x", "X", ""], 0.2)
            for name in ("os", "appid", "area", "ch", "vs")
        }
        return {"mid": device, "uid": account, **attributes}

    def event_fields(self) -> dict:
        return {
            **self.log_fields(),
            "evid": self.any_of(
                ["coupon"] * 14
                + [
                    "clickItem",
                    "clickItem",
                    "addCart",
                    "addCart",
                    "Coupon",
                    "clickitem",
                ]
            ),
            "pgid": self.any_of(["1", "2", "10", ""]),
            "npgid": self.any_of(["1", "2", "10", "9"]),
            "itemid": self.any_of(PRODUCTS),
        }

    def order_id(self) -> str | None:
        return self.any_of(
            ["1"] * 15 + [str(number) for number in range(2, 60)] + [""], 0.03
        )

    def header_fields(self) -> dict:
        order_id = self.order_id()
        previous_order_id = str(int(order_id) - 1) if order_id else "1"
        fields = {
            "id": order_id,
            "province_id": self.any_of(["1", "2", "3"]),
            "consignee_tel": self.any_of(
                ["10000001234", "10042", "", "12", "+00 1000 0001 234"]
            ),
            "order_comment": self.any_of(["", 'two\nlines, "quoted"']),
            "order_status": self.any_of(["1", "2", "5"]),
            "payment_way": self.any_of(["1", "2"], 0.2),
            "user_id": self.any_of([*ACCOUNTS, "unknown"]),
            "total_amount": self.any_of(AMOUNTS * 3 + BAD_AMOUNTS, 0.02),
            "create_time": self.text_time(),
            "parent_order_id": self.any_of(
                [previous_order_id] * 12 + [self.order_id(), order_id, "", "missing"]
            ),
        }
        return fields | {"expire_time": fields["create_time"]}

    def line_fields(self) -> dict:
        return {
            "id": self.any_of([str(self.randrange(300))] * 30 + [""], 0.03),
            "order_id": self.order_id() if self.random() < 0.95 else "missing",
            "sku_name": self.any_of(NAMES),
            "sku_id": self.any_of(PRODUCTS),
            "order_price": self.any_of(AMOUNTS * 3 + BAD_AMOUNTS, 0.02),
            "sku_num": self.any_of(
                ["1", "2", "007", "0", "999999"] * 8 + ["1000000", "-1", "two", ""],
                0.02,
            ),
        }

    def user_fields(self) -> dict:
        return {
            "id": self.any_of(ACCOUNTS),
            "login_name": "someone",
            "user_level": self.any_of(["1"] * 5 + ["10", ""]),
            "birthday": self.any_of(["1980-05-05"] * 9 + BIRTHDAYS),
            "gender": self.any_of(["M"] * 5 + ["F", "F", "m", ""]),
        }

    def messages(self, count: int, make_fields, is_log: bool = False) -> list[dict]:
        rows: list[dict] = []
        for msg_id in self.sample(range(10 * count), count):
            if not rows or self.random() > 0.1:
                payload = make_fields()
                event_seconds = self.second()
            lag = self.choice(
                [0] * 12 + [0.0007, 1, 600, 600.0009, 600.001, DAY, -3, -20 * DAY]
            )
            event_time_field = {"ts": epoch_ms_at(event_seconds)} if is_log else {}
            rows.append(
                {
                    "msg_id": msg_id,
                    "arrival_ts": timestamp_at(event_seconds + lag),
                    **payload,
                    **event_time_field,
                }
            )
        return rows

    def request(self, request_id: int) -> dict:
        payload = {
            name: value
            for name, value in self.event_fields().items()
            if value is not None or self.random() < 0.5
        }
        payload = {
            name: (
                int(value)
                if value and value.isdigit() and self.random() < 0.5
                else value
            )
            for name, value in payload.items()
        }
        payload |= self.choice(
            [
                {"type": "startup"},
                {"type": "event"},
                {"type": "Startup"},
                {"type": None},
                {},
            ]
        )
        payload |= self.choice(
            [
                {},
                {},
                {"ts": 5},
                {"ts": {"a": [1]}},
                {"ext": {"ts": 1, "type": "startup"}, "on": True},
            ]
        )
        shuffled = dict(self.sample(list(payload.items()), len(payload)))
        body = json.dumps(
            shuffled, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return {
            "request_id": request_id,
            "arrival_ts": timestamp_at(self.second() + self.choice([0, 0.0009])),
            "body": self.choice(MALFORMED_BODIES) if self.random() < 0.08 else body,
        }

    def image(self, fields: dict) -> list | None:
        pairs = [{"name": name, "value": value} for name, value in fields.items()]
        noise = self.choice(
            [[]] * 5
            + [
                [None],
                [{"name": None, "value": "x"}],
                [{"name": "id", "value": "overridden"}],
            ]
        )
        return self.any_of([noise + pairs] * 30 + [[]])

    def entries(self, count: int) -> list[dict]:
        row_factories = {
            "order_info": self.header_fields,
            "order_detail": self.line_fields,
            "user_info": self.user_fields,
        }
        rows = []
        for seq in range(count):
            table = self.choice(list(row_factories))
            rows.append(
                {
                    "seq": seq,
                    "ts": epoch_ms_at(self.second()),
                    "db_name": self.any_of(["shop"] * 20 + ["Shop"], 0.02),
                    "table_name": self.any_of([table] * 20 + ["cart_info"], 0.02),
                    "entry_type": self.choice(["ROWDATA"] * 20 + ["HEARTBEAT"]),
                    "op": self.any_of(
                        ["INSERT"] * 6 + ["UPDATE", "UPDATE", "DELETE", "ALTER"], 0.02
                    ),
                    "row_images": self.any_of(
                        [
                            [
                                self.image(row_factories[table]())
                                for _ in range(self.randrange(4))
                            ]
                        ]
                    ),
                }
            )
        return rows + self.choices(rows, k=count // 10)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    days = [
        "2024-01-01",
        "2024-01-02",
        "2024-01-02",
        "2024-01-03",
        "2024-1-2",
        "2024-02-30",
    ]
    return {
        "startup_log": generator.messages(
            400, lambda: {"log_type": "startup", **generator.log_fields()}, is_log=True
        ),
        "event_log": generator.messages(1200, generator.event_fields, is_log=True),
        "order_info": generator.messages(300, generator.header_fields),
        "order_detail": generator.messages(600, generator.line_fields),
        "user_info": generator.messages(150, generator.user_fields),
        "collector_log": [generator.request(request_id) for request_id in range(800)],
        "change_log": generator.entries(900),
        "search_words": [{"word": word} for word in WORDS],
        "search_requests": [
            {
                "request_id": request_id,
                "dt": generator.any_of(days),
                "keyword": generator.any_of(KEYWORDS),
                "startpage": generator.any_of([1, 1, 2, 3, 0, -1, 2**31 - 1]),
                "page_size": generator.any_of([1, 3, 5, 0, 2**31 - 1]),
            }
            for request_id in range(150)
        ],
        "device_reviews": [
            {
                "review_id": review_id,
                "mid": generator.choice([*DEVICES, f"far_{review_id}"]),
                "reviewed_ts": timestamp_at(generator.choice([22, 26, 27, 30]) * DAY),
                "is_abuse": generator.any_of([True, False], 0.2),
            }
            for review_id in range(20)
        ],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write the tables from ``generate_edge_case_rows`` to a directory. Requires an active SparkSession."""
    return append_input_files(output_dir, **generate_edge_case_rows(seed))
