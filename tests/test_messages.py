import json
import random

from plumewatch.schema import SCORE_FIELDS, TEXT_FIELDS, WIRE_FIELDS
from plumewatch.sources.messages import (
    with_routing_columns,
    decode_messages,
    json_object_expr,
    encode_message_value,
)
from tests.samples import DEVICE, make_df, messages, payload, make_reading

# Synthetic message values covering edge cases and deliberately malformed input.
EDGE_CASE_VALUES = [
    None,
    b"",
    b"null",
    b"[]",
    b"[{}]",
    b'"text"',
    b"{}",
    b" {\n} \t",
    b"{} x",
    b"{}{}",
    b"{},{}",
    b"{}]}",
    b'{}],"x":[{}',
    b"{'poc':'1'}",
    b'{"poc":"1",}',
    b'{"poc":01}',
    b'{"poc":"a\tb"}',
    b'{"other":"\\q"}',
    b'{"poc":"\xff"}',
    b"\xef\xbb\xbf{}",
    b'{"anomaly":NaN}',
    b'{"anomaly":"NaN"}',
    b'{"anomaly":"0.5"}',
    b'{"anomaly":true}',
    b'{"error":[1]}',
    b'{"anomaly":1,"error":null,"prediction":9.999999999999974E-4,"predictionNext":0.30000000000000004}',
    b'{"anomaly":"high","anomaly":0.5,"poc":"1","poc":null}',
    b'{"Anomaly":0.9,"relay":{"anomaly":1.0,"poc":2}}',
    b'{"poc":1,"mdl" : 0.020 ,"latitude":-1E+2,"datum":true,"uncertainty":[1,"a"]}',
    b'{"qualifier":"\\"poc\\":1,","methodName":":1,","\\u0070oc":"\\ud83c\\udf2b"}',
    b'{"poc":-0}',
    b'{"mdl":1e999}',
    b'{"relay":{"mdl":"0.02"},"mdl":0.020}',
    b'{"poc":"1.5","poc":1.50}',
    b'{"\\u0070oc":1.50}',
    b"{1:2}",
    b'{"poc":"1","__envelope__":"x"}',
    b'{"poc":"1"},{"__envelope__":true}]} junk',
    b'{"anomaly":{"a":1,"a":2}}',
    b'{"qualifier":"' + b'\\"1,' * 50_000 + b'","mdl":0.10}',
]


class RawJsonNumber(str):
    """A JSON number stored as its original text."""


def reference_decode(value):
    """Decode a message with Python's JSON parser in strict mode and return (error reason, fields)."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            value.decode(),
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (AttributeError, ValueError):
        return "bad_json", None
    if not isinstance(parsed, dict):
        return "bad_json", None
    if not all(
        isinstance(parsed.get(wire_name), RawJsonNumber | None)
        for wire_name in SCORE_FIELDS.values()
    ):
        return "bad_score", None
    text_values = {
        name: parsed.get(wire_name) for name, wire_name in TEXT_FIELDS.items()
    }
    for name, text in text_values.items():
        if not isinstance(text, str | None):
            text_values[name] = json.dumps(
                json.loads(value)[TEXT_FIELDS[name]], separators=(",", ":")
            )
    return None, text_values | {
        name: float(parsed.get(wire_name) or 0)
        for name, wire_name in SCORE_FIELDS.items()
    }


def make_corrupted_messages(n_copies):
    """Yield copies of a short synthetic message with random bytes inserted, replaced or deleted."""
    rng = random.Random(5)
    original = (
        b'{"poc":"1","mdl":0.50,"x":{"y":[1,"z"]},"anomaly":0.75,"datum":"a\\"b"}'
    )
    for _ in range(n_copies):
        value = bytearray(original)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(value) + 1)
            value[index : index + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ 01e-.\x00\xc3', k=rng.randint(0, 1)
            )
        yield bytes(value)


def test_decoding_matches_strict_reference_parser(spark):
    values = [*EDGE_CASE_VALUES, *make_corrupted_messages(3000)]
    for row in (
        decode_messages(messages(spark, values), TEXT_FIELDS).toArrow().to_pylist()
    ):
        error_reason, fields = reference_decode(row["msg_value"])
        assert (None if row["readable"] else row["reason"]) == error_reason, row[
            "msg_value"
        ]
        assert error_reason or {name: row[name] for name in WIRE_FIELDS} == fields, row[
            "msg_value"
        ]


def test_decoding_reports_first_validation_failure(spark):
    values = [
        payload(make_reading())[:-1],
        make_reading(value="?", time_gmt="", anomaly="high"),
        make_reading(value="?", time_gmt=""),
        make_reading(value="?", poc=None),
        make_reading(),
    ]
    rows = (
        decode_messages(messages(spark, values))
        .orderBy("msg_offset")
        .select("reason", "device_id")
        .collect()
    )
    assert rows == [
        ("bad_json", None),
        ("bad_score", DEVICE),
        ("bad_time", DEVICE),
        ("bad_measurement", "10-001-0002-44201-null"),
        (None, DEVICE),
    ]


def test_encoding_is_compact_and_round_trips(spark):
    reading = make_reading(qualifier='"a"\\ /\t\n\x1f\x7f é🌫 ', datum=None)
    df = with_routing_columns(make_df(spark, [reading], "readings"), 10).selectExpr(
        "*", f"{json_object_expr(TEXT_FIELDS)} AS texts"
    )
    encoded, encoded_from_json = df.select(
        encode_message_value(), encode_message_value("texts")
    ).first()
    fields = reading | dict.fromkeys(SCORE_FIELDS, 0.0)
    expected_json = json.dumps(
        {wire_name: fields[name] for name, wire_name in WIRE_FIELDS.items()},
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert (
        encoded
        == encoded_from_json
        == expected_json.replace("\\u001f", "\\u001F").encode()
    )
    assert (
        decode_messages(messages(spark, [encoded]), TEXT_FIELDS)
        .select(*WIRE_FIELDS)
        .first()
        .asDict()
        == fields
    )
