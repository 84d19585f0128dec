"""Edge case tests for column expressions. Phone numbers and malformed JSON are synthetic test data."""

import json
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from tillflow.functions import json_text, numbers, people, times, tokens


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column expression and maps each input to its result."""

    def evaluate(expression, inputs, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
        return dict(df.select("value", expression(F.col("value"))).collect())

    return evaluate


def test_parse_amount_returns_exact_decimal_or_null(apply):
    valid = {
        text: Decimal(text)
        for text in ("0", "-35.00", "12.5", "007", "999999999999.99")
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "1.",
            ".5",
            "1.234",
            "1e3",
            "+1",
            " 1",
            "1\n",
            "１",
            "1,280.00",
            "1" * 13,
        ]
    )
    assert apply(numbers.parse_amount, valid | invalid) == valid | invalid


def test_parse_quantity_accepts_one_to_six_digits(apply):
    expected = {
        "0": 0,
        "007": 7,
        "999999": 999999,
        "1000000": None,
        "-1": None,
        "1.0": None,
        "": None,
    }
    assert apply(numbers.parse_quantity, expected) == expected


def test_timestamp_validation_requires_exact_format_and_valid_datetime(apply):
    valid = dict.fromkeys(
        ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1582-10-10 00:00:00"], True
    )
    invalid = [
        None,
        "",
        "2024-01-01",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:00",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "0000-01-01 00:00:00", "2024-01-01 00:00:00\n"], False
    )
    assert apply(times.is_time_text, expected) == expected


def test_timestamps_parse_as_utc_during_session_dst_gap(apply):
    expected = {"2024-03-10 02:30:00": 1_710_037_800_000, "1969-12-31 23:59:59": -1000}
    assert apply(times.millis_of_text, expected) == expected


def test_day_and_hour_roll_over_at_utc_midnight(apply):
    actual = apply(
        lambda ms: F.struct(times.day_of(ms), times.hour_of(ms)),
        [-1, 0, 86_399_999],
        "bigint",
    )
    assert actual == {
        -1: (date(1969, 12, 31), "23"),
        0: (date(1970, 1, 1), "00"),
        86_399_999: (date(1970, 1, 1), "23"),
    }


def test_mask_phone(apply):
    expected = {
        "10000001234": "100****1234",
        "10042": "100****",
        "12": "12****",
        "": "****",
        None: None,
    }
    assert apply(people.mask_phone, expected) == expected


def test_age_uses_365_day_years_and_truncates_toward_zero(apply):
    expected = {
        "2000-08-20": 20,
        "2000-08-21": 19,
        "2020-12-01": 0,
        "2022-01-01": -1,
        "2000-02-30": None,
        "": None,
    }
    assert (
        apply(lambda birthday: people.age_on(birthday, date(2020, 8, 15)), expected)
        == expected
    )


def test_percent_rounds_half_up(apply):
    assert apply(
        lambda total: numbers.percent(F.lit(1), total), [16, 3, 0], "bigint"
    ) == {16: 6.3, 3: 33.3, 0: 0.0}


def test_percent_change_rounds_only_once(apply):
    base = Decimal(10**12)
    expected = {
        base + 5 * 10**7: 0.01,
        base - 5 * 10**7: -0.01,
        base + 5 * 10**7 - Decimal("0.01"): 0.0,
    }
    actual = apply(
        lambda current: numbers.percent_change(
            current, numbers.cast_money_total(F.lit(base))
        ),
        expected,
        "decimal(28,2)",
    )
    assert actual == expected


def test_tokenize_with_and_without_dictionary(apply):
    name = "蓝牙耳机C++ 2x4G ５Ｇ𠮷"
    assert apply(tokens.tokenize, [name, None]) == {
        name: ["蓝", "牙", "耳", "机", "c", "2x4g", "𠮷"],
        None: [],
    }
    dict_tokens = apply(
        lambda text: tokens.tokenize(
            text, ["蓝牙", "蓝牙耳机", "c++", "2.4g", "", "\\e"]
        ),
        [name],
    )
    assert dict_tokens == {name: ["蓝牙耳机", "c++", "2x4g", "𠮷"]}


def test_parse_object_accepts_only_a_single_valid_json_object(apply):
    valid = [
        "{}",
        ' \n{"a":1}\t',
        '{"a":1,"a":2}',
        '{"x":{"b":1,"b":2}}',
        '{"x":1e999}',
        '{"_seal":"0"}',
    ]
    invalid = [
        None,
        "",
        "null",
        "1",
        '"a"',
        "[]",
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        '{},{"_seal":"0"}]',
    ]
    invalid += ['{}],"elements":[{}', '{"a":"cut off\n}']
    nonstandard = [
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":1,}',
        '{"x":"\n"}',
        "{}//",
    ]
    parsed = apply(
        lambda text: json_text.parse_object(text, ["a"]), valid + invalid + nonstandard
    )
    assert {text for text, record in parsed.items() if record is not None} == set(valid)


def test_parse_object_preserves_original_field_text(apply):
    expected = {
        f'{{"a": {text}}}': text
        for text in ("17", "12.50", "1E3", "-0", "-0.0", "12345678.5", "true", "[1]")
    }
    expected |= {
        '{"a":" \\u00e9"}': " é",
        '{"a":null}': None,
        '{"A":1,"x":{"a":1}}': None,
    }
    expected |= {'{"a":",\\"a\\":1.50"}': ',"a":1.50'}
    expected |= {
        f'{{"x":1, "a" : {text} ,"y":2}}': text
        for text in ('{"a":1.5,"b": "]\\""}', "[1.50,1e3]")
    }
    expected |= {'{"\\u0061":1.50}': "1.50", '{"x":{"a":1.5},"a":null}': None}
    parsed = apply(lambda text: json_text.parse_object(text, ["a"]), expected)
    assert {text: record.a for text, record in parsed.items()} == expected


def _random_value(rng: Random, depth: int) -> object:
    kind = rng.randrange(3 if depth else 1)
    if kind == 1:
        return [_random_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    if kind == 2:
        return _random_object(rng, depth - 1)
    return rng.choice(
        [
            None,
            True,
            False,
            -1,
            2.5,
            10**40,
            "",
            "ts",
            '","ts":1',
            "}]{[",
            "\\",
            "a\nb",
            "手机",
            "true",
        ]
    )


def _random_object(rng: Random, depth: int) -> dict:
    keys = rng.sample(["ts", "ts ", "TS", "a", "", '"ts"', ","], rng.randrange(5))
    return {key: _random_value(rng, depth) for key in keys}


def _random_bodies() -> list[str]:
    rng = Random(1)
    dump_options = [
        {},
        {"indent": "\t"},
        {"separators": (",", ":"), "ensure_ascii": False},
        {"separators": (" ,\r\n", " : ")},
    ]
    edge_cases = [
        '{"\\u0074s":1,"a":1.50}',
        '{"ts":1,"ts":2}',
        "{ }",
        json.dumps({"ts": 1, "trace": 'a\\"' * 100_000}),
    ]
    return edge_cases + [
        json.dumps(_random_object(rng, 3), **rng.choice(dump_options))
        for _ in range(500)
    ]


def _is_single_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_validation_of_mutated_bodies_matches_stdlib_json(apply):
    body = '{\n"x": [1.5e3, {"a": null}, "\\u00e9"],\n"b": -2.50\n,"a": "text"\n}'
    edits = ["", *"\"\\,:{}[]\n\t\0 -+.e0x'/"]
    mutated_bodies = {
        body[:pos] + edit + body[pos + length :]
        for pos in range(len(body) + 1)
        for length in (0, 1, 2, 99)
        for edit in edits
    }
    parsed = apply(
        lambda text: json_text.parse_object(text, ["a", "b"]), mutated_bodies
    )
    assert {
        text
        for text, record in parsed.items()
        if (record is not None) != _is_single_json_object(text)
    } == set()


def test_set_json_timestamp_replaces_only_top_level_ts(apply):
    for body, line in apply(
        lambda text: json_text.set_json_timestamp(text, F.lit(42)), _random_bodies()
    ).items():
        members = [
            json.loads(text, object_pairs_hook=tuple, parse_float=str)
            for text in (body, line)
        ]
        assert members[1] == (
            ("ts", 42),
            *[member for member in members[0] if member[0] != "ts"],
        )
        assert "\n" not in line and "\r" not in line


def test_member_types_match_stdlib_json(apply):
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    for body, members in apply(json_text.member_types, _random_bodies()).items():
        assert members == [
            (name, type_names.get(type(value), "null"))
            for name, value in json.loads(body).items()
        ]
