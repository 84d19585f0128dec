"""Expressions that parse and timestamp JSON objects while preserving the raw text of their values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import string_columns_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING = rf'"{_STRING_CONTENT}"'
_WHITE_SPACE = " \t\r\n"
_REFORMATTED_VALUE_PATTERN = r":\s*+(?:[-\[{]|\d++[.eE])"
_TS_MEMBER = r'"(?:t|\\u0074)(?:s|\\u0073)"\s*:'
_UP_TO_NEXT_MEMBER = rf'(?:{_STRING}|[^",]++|,(?!\s*{_STRING}\s*:))++'


def _strip_outer_braces(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    return F.substring(trimmed, 2, F.length(trimmed) - 2)


def _nesting_depth_delta(fragment: Column) -> Column:
    without_strings = F.regexp_replace(fragment, _STRING, "")
    delta = F.regexp_count(without_strings, F.lit(r"[\[{]")) - F.regexp_count(
        without_strings, F.lit(r"[\]}]")
    )
    return F.when(fragment.rlike(r"[\[\]{}]"), delta).otherwise(0)


def _split_top_level_members(members: Column) -> Column:
    """Split the body of a valid JSON object into its top-level members, leaving nested values intact."""

    def append_fragment(acc: Column, fragment: Column) -> Column:
        # Valid JSON never contains this control character, so it is a safe delimiter.
        separator = F.when(acc["depth"] == 0, "\x01").otherwise(",")
        return F.struct(
            (acc["depth"] + _nesting_depth_delta(fragment)).alias("depth"),
            F.array_append(acc["pieces"], F.concat(separator, fragment)).alias(
                "pieces"
            ),
        )

    initial = F.struct(
        F.lit(0).alias("depth"), F.array().cast("array<string>").alias("pieces")
    )
    fragments = F.regexp_extract_all(members, F.lit(_UP_TO_NEXT_MEMBER), 0)
    delimited = F.aggregate(
        fragments, initial, append_fragment, lambda acc: F.array_join(acc["pieces"], "")
    )
    return F.array_remove(F.split(delimited, "\x01"), "")


def _stringify_values(text: Column, fields: Sequence[str]) -> Column:
    """Quote the object's raw values as strings, since the parser would otherwise normalize 12.50 to 12.5.

    Returns null unless one of ``fields``, or a member with an escaped name, may hold a value the parser
    reformats, such as a decimal, an array or an object.
    """

    def quote_value(member: Column) -> Column:
        key_prefix = F.regexp_extract(member, rf"\A\s*{_STRING}\s*:", 0)
        value = F.btrim(F.substr(member, F.length(key_prefix) + 1), F.lit(_WHITE_SPACE))
        quoted = F.concat(key_prefix, _strip_outer_braces(F.to_json(F.array(value))))
        return F.when(value.startswith('"') | (value == "null"), member).otherwise(
            quoted
        )

    rewritten = F.concat(
        F.lit("{"),
        F.array_join(
            F.transform(
                _split_top_level_members(_strip_outer_braces(text)), quote_value
            ),
            ",",
        ),
    )
    needs_quoting = text.rlike(_REFORMATTED_VALUE_PATTERN) & text.rlike(
        rf'(?:"(?:{"|".join(fields)})|\\u\w++)"\s*{_REFORMATTED_VALUE_PATTERN}'
    )
    return F.when(needs_quoting, F.concat(rewritten, F.lit("}")))


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse the top-level ``fields`` into a struct of strings; null unless ``text`` is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed in an
    array between two sentinels that hold its hash, and is valid only if both are read back without error.
    Values whose raw text must be preserved are read from a fourth, stringified element.

    The result is a single-row generator for ``select`` or ``withColumn``, which prevents Spark from
    inlining the parse into every downstream filter on its fields.
    """
    text_hash = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), text_hash, F.lit('"}'))
    elements = F.concat_ws(
        ",", sentinel, text, sentinel, _stringify_values(text, fields)
    )
    schema = f"elements array<struct<{string_columns_ddl([*fields, '_seal'])}>>, error string"
    parsed = F.from_json(
        F.concat(F.lit('{"elements":['), elements, F.lit("]}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_payload(result: Column) -> Column:
        leading, payload, trailing, raw_values = (
            F.get(result["elements"], index) for index in range(4)
        )
        is_valid = (
            result["error"].isNull()
            & (leading["_seal"] == text_hash)
            & (trailing["_seal"] == text_hash)
        )
        return F.when(is_valid, F.coalesce(raw_values, payload))

    return F.explode(F.transform(F.array(parsed), extract_valid_payload))


def set_json_timestamp(text: Column, millis: Column) -> Column:
    """Set the top-level ``ts`` of a valid JSON object to ``millis`` and return the object as a single line.

    Other members are copied as raw text, so numbers, escapes and unknown fields are preserved.
    """
    members = F.replace(F.replace(_strip_outer_braces(text), F.lit("\n")), F.lit("\r"))
    may_have_ts = text.contains('"ts"') | text.contains("\\u007")
    without_ts = F.filter(
        _split_top_level_members(members),
        lambda member: ~member.rlike(rf"\A\s*{_TS_MEMBER}"),
    )
    other_members = F.when(may_have_ts, F.array_join(without_ts, ",")).otherwise(
        members
    )
    with_ts = F.concat(
        F.lit('{"ts":'), millis.cast("string"), F.lit(","), other_members
    )
    return F.concat(F.rtrim(with_ts, F.lit(", \t")), F.lit("}"))


def member_types(text: Column) -> Column:
    """Return an array of ``struct<field, json_type>``, one per distinct top-level key of a valid JSON object.

    Every string is prefixed with 's' before parsing, so the first character of each value identifies its type.
    """
    tagged = F.regexp_replace(text, rf'"({_STRING_CONTENT})"', '"s$1"')

    def infer_member_type(member: Column) -> Column:
        first_char = F.substring(member["value"], 1, 1)
        json_type = (
            F.when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("field"),
            json_type.alias("json_type"),
        )

    def infer_schema(members: Column) -> Column:
        keys = F.map_keys(members)
        deduplicated = F.filter(
            F.map_entries(members),
            lambda member, i: F.array_position(keys, member["key"]) == i + 1,
        )
        return F.transform(deduplicated, infer_member_type)

    return F.flatten(
        F.transform(
            F.array(F.from_json(tagged, "map<string,string>", _STRICT_JSON_OPTIONS)),
            infer_schema,
        )
    )
