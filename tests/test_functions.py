import math
from datetime import datetime

import pytest

from plumewatch.functions import encoders, fields
from plumewatch.functions.normal import normal_cdf
from plumewatch.model.config import ModelConfig
from tests import plain_model
from tests.samples import DEVICE, make_df, make_reading

CONFIG = ModelConfig()


def evaluate_expression(spark, expression, values, data_type):
    """Evaluate a SQL expression over column `x` and map each input value to its result."""
    result = (
        make_df(spark, [(value,) for value in values], f"x {data_type}")
        .selectExpr(expression)
        .toArrow()
    )
    return dict(zip(values, result.column(0).to_pylist()))


def test_device_id_preserves_raw_codes(spark):
    readings_df = make_df(
        spark,
        [
            make_reading(),
            make_reading(poc=None),
            make_reading(state_code="", site_num=" 2"),
        ],
        "readings",
    )
    device_ids = [row[0] for row in readings_df.selectExpr(fields.DEVICE_ID).collect()]
    assert device_ids == [DEVICE, "10-001-0002-44201-null", "-001- 2-44201-1"]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "0.016": 0.016,
        "  2E-2 ": 0.02,
        "-999": -999.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "1f",
        "0x1p2",
        "1\n",
        "\t1",
        "1 2",
        "１",
        "1e",
        "1,5",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, fields.parse_number("x"), expected, "string")
        == expected
    )


def test_event_time_ignores_session_time_zone(spark):
    expected = {
        ("2024-03-10", "2:30"): datetime(2024, 3, 10, 2, 30),
        ("2024-02-29", "23:59"): datetime(2024, 2, 29, 23, 59),
        ("0001-01-01", "00:00"): datetime(1, 1, 1),
        ("1582-10-10", "0:00"): datetime(1582, 10, 10),
    }
    expected |= {
        (date, "05:00"): None
        for date in (
            None,
            "2023-02-29",
            "14-01-01",
            "0000-01-01",
            "2024-1-1",
            " 2024-01-01",
        )
    }
    expected |= {
        ("2024-01-01", time): None
        for time in (None, "", "24:00", "5:60", "5:0", "05:00 ", "05:00\n", "05:00:00")
    }
    result = (
        make_df(spark, expected, "date_gmt string, time_gmt string")
        .selectExpr(fields.EVENT_TIME)
        .toArrow()
    )
    assert result.column(0).to_pylist() == list(expected.values())


def test_bucket_clips_and_rounds_to_nearest_level(spark):
    expected = {level / 1000: level for level in range(101)} | {
        -999.0: 0,
        0.25: 100,
        0.0164: 16,
        0.0166: 17,
    }
    assert (
        evaluate_expression(spark, encoders.bucket("x", CONFIG), expected, "double")
        == expected
    )


def test_season_centres(spark):
    expected = {
        datetime(2014, 1, 1): 0,
        datetime(2014, 7, 29): 70,
        datetime(2016, 12, 31, 23, 59): 123,
    }
    assert (
        evaluate_expression(
            spark, encoders.get_season_centre("x", CONFIG), expected, "timestamp_ntz"
        )
        == expected
    )


def test_input_bits_wrap_at_year_boundary(spark):
    bits = evaluate_expression(
        spark, encoders.encode_input_bits("x", "x % 101", CONFIG), range(124), "int"
    )
    assert bits == {
        centre: sorted(plain_model.encode_active_bits(CONFIG, centre, centre % 101))
        for centre in range(124)
    }
    assert {len(active_bits) for active_bits in bits.values()} == {
        82
    } and CONFIG.n_inputs == 275


def test_normal_cdf(spark):
    points = [step / 8 for step in range(-120, 121)] + [-1e9, 1e9]
    expected = {z: math.erfc(-z / math.sqrt(2)) / 2 for z in points}
    assert evaluate_expression(
        spark, normal_cdf("x"), points, "double"
    ) == pytest.approx(expected, rel=0, abs=1e-14)
