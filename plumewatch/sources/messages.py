"""Serialize readings to JSON messages and deserialize them."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.functions.fields import (
    DEVICE_ID,
    REJECTION_REASON,
    with_columns_evaluated_once,
    with_series_columns,
)
from plumewatch.functions.routing import home_partition
from plumewatch.schema import SCORE_FIELDS, SERIES_FIELDS, TEXT_FIELDS, WIRE_FIELDS

# Sentinels that the parser inserts into a message. They are random so payloads cannot collide with or forge them.
ENVELOPE_FIELD = f"envelope_{secrets.token_hex(8)}"
NUMBER_MARKER = f"#{secrets.token_hex(8)}"
PAYLOAD = f"get(parsed.{ENVELOPE_FIELD}, 0)"
STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage')"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def json_object_expr(columns: Iterable[str]) -> str:
    """Return SQL that serializes the columns to a JSON object keyed by wire name, including null fields."""
    fields = ", ".join(f"{name} AS {WIRE_FIELDS[name]}" for name in columns)
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"


def encode_message_value(text_json: str | None = None) -> Column:
    """Encode the 28 wire fields as a UTF-8 JSON object.

    If given, `text_json` is a SQL expression for the text fields already serialized as a JSON object.
    """
    if text_json is None:
        return F.expr(f"binary({json_object_expr(WIRE_FIELDS)})")
    prefix = f"left({text_json}, length({text_json}) - 1)"
    suffix = f"substr({json_object_expr(SCORE_FIELDS)}, 2)"
    return F.expr(f"binary({prefix} || ',' || {suffix})")


def with_routing_columns(readings: DataFrame, n_partitions: int) -> DataFrame:
    """Add `partition_no` and `msg_key`, and default any missing score columns to 0."""
    return readings.selectExpr(
        "*",
        *(f"0D AS {name}" for name in SCORE_FIELDS if name not in readings.columns),
        f"{home_partition(DEVICE_ID, n_partitions)} AS partition_no",
        f"binary({DEVICE_ID}) AS msg_key",
    )


def encode_messages(readings: DataFrame, n_partitions: int) -> DataFrame:
    """Add each reading's `partition_no`, `msg_key` and `msg_value`."""
    return with_routing_columns(readings, n_partitions).withColumn(
        "msg_value", encode_message_value()
    )


def decode_messages(messages: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Parse `msg_value` without dropping invalid rows.

    Adds the series columns, the four scores, the requested text `fields`, `readable`, and `reason`:
    the first of 'bad_json', 'bad_score', 'bad_time' and 'bad_measurement' that applies, or null.
    """
    names = list(dict.fromkeys([*SERIES_FIELDS, *fields]))
    is_object = (
        f"parsed.damage IS NULL AND size(parsed.{ENVELOPE_FIELD}) = 2 "
        f"AND {PAYLOAD} IS NOT NULL AND get(parsed.{ENVELOPE_FIELD}, 1).{ENVELOPE_FIELD}"
    )
    has_valid_scores = " AND ".join(
        f"startswith({PAYLOAD}.{wire_name}, '{NUMBER_MARKER}') IS NOT FALSE"
        for wire_name in SCORE_FIELDS.values()
    )
    parsed = with_columns_evaluated_once(
        messages,
        parsed=_parse_json_expr(
            [WIRE_FIELDS[name] for name in (*names, *SCORE_FIELDS)]
        ),
    )
    parse_error = f"CASE WHEN ({is_object}) IS NOT TRUE THEN 'bad_json' WHEN NOT ({has_valid_scores}) THEN 'bad_score' END"
    readings = with_columns_evaluated_once(
        parsed, fault=parse_error, payload=PAYLOAD
    ).selectExpr(
        "* EXCEPT (parsed, payload)",
        *(
            f"{_as_score(f'payload.{wire_name}')} AS {name}"
            for name, wire_name in SCORE_FIELDS.items()
        ),
        *(
            f"{_strip_number_markers(f'payload.{TEXT_FIELDS[name]}')} AS {name}"
            for name in names
        ),
    )
    return with_series_columns(readings).selectExpr(
        "* EXCEPT (fault, device_id)",
        "if(fault <=> 'bad_json', NULL, device_id) AS device_id",
        "fault IS NULL AS readable",
        f"ifnull(fault, {REJECTION_REASON}) AS reason",
    )


def decode_readable_messages(
    messages: DataFrame, fields: Iterable[str] = ()
) -> DataFrame:
    """Decode messages and keep those that are a single JSON object with numeric scores."""
    return decode_messages(messages, fields).filter("readable")


def decode_usable_messages(
    messages: DataFrame, fields: Iterable[str] = ()
) -> DataFrame:
    """Decode messages and keep the readable ones that also have a valid timestamp and measurement."""
    return decode_messages(messages, fields).filter("reason IS NULL")


def _parse_json_expr(wire_names: list[str]) -> str:
    """Return SQL that strictly parses `msg_value`, reading each of the given fields as a string.

    Spark normalizes unquoted numbers (0.020 becomes 0.02), so each number is first quoted and wrapped in markers.
    Spark also ignores anything after the first JSON value, so the payload is wrapped in an array with a sentinel
    as its second element. Trailing content is detected because it displaces the sentinel.
    """
    number_regex = (
        rf'\G([^"0-9-]*+(?:{JSON_STRING}[^"0-9-]*+)*+)({JSON_NUMBER})(?=\s*+[,}}\]])'
    )
    replacement = f'"{NUMBER_MARKER}$2{NUMBER_MARKER}"'
    marked_json = f"regexp_replace(try_validate_utf8(string(msg_value)), r'{number_regex}', '$1{replacement}')"
    struct_fields = [
        *(f"{wire_name}: string" for wire_name in wire_names),
        f"{ENVELOPE_FIELD}: boolean",
    ]
    return f"""from_json(
        '{{"{ENVELOPE_FIELD}":[' || {marked_json} || ',{{"{ENVELOPE_FIELD}":true}}]}}',
        '{ENVELOPE_FIELD} array<struct<{", ".join(struct_fields)}>>, damage string',
        {STRICT_JSON_OPTIONS})"""


def _as_score(value: str) -> str:
    return f"ifnull(try_cast(replace(substr({value}, {len(NUMBER_MARKER) + 1}), '{NUMBER_MARKER}') AS double), 0D)"


def _strip_number_markers(value: str) -> str:
    """Return SQL that removes number markers from a scalar or from a serialized array or object.

    Uses `replace` because a regex per field would make the generated method too large for the JVM to compile.
    """
    return f"""replace(replace(replace({value}, '"{NUMBER_MARKER}'), '{NUMBER_MARKER}"'), '{NUMBER_MARKER}')"""
