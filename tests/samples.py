"""Builders for small test inputs. All readings and messages are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumewatch.schema import MESSAGE_SCHEMA, SCORE_FIELDS, TEXT_FIELDS, WIRE_FIELDS
from plumewatch.sources.catalog import SCHEMAS

START = datetime(2024, 3, 9, 20, 30)
DEVICE = "10-001-0002-44201-1"

# One hourly ozone reading.
OZONE = {
    "state_code": "10",
    "county_code": "001",
    "site_num": "0002",
    "parameter_code": "44201",
    "poc": "1",
    "latitude": "38.986672",
    "longitude": "-75.5568",
    "datum": "WGS84",
    "parameter_name": "Ozone",
    "date_local": "2014-01-01",
    "time_local": "00:00",
    "date_gmt": "2014-01-01",
    "time_gmt": "05:00",
    "sample_measurement": "0.016",
    "units_of_measure": "Parts per million",
    "mdl": "0.005",
    "uncertainty": "",
    "qualifier": "",
    "method_type": "FEM",
    "method_code": "047",
    "method_name": "INSTRUMENTAL - ULTRA VIOLET",
    "state_name": "Delaware",
    "county_name": "Kent",
    "date_of_last_change": "2014-02-12",
}


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples; `schema` is a DDL string or the name of a stored table."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_reading(hour=None, value=None, **overrides):
    fields = OZONE | overrides
    if hour is not None:
        fields["date_gmt"], fields["time_gmt"] = (
            f"{START + timedelta(hours=hour):%Y-%m-%d %H:%M}".split()
        )
    if value is not None:
        fields["sample_measurement"] = str(value)
    return fields


def line(fields, *extra):
    return ",".join([*(fields[name] for name in TEXT_FIELDS), *extra])


def payload(fields):
    return json.dumps(
        {
            WIRE_FIELDS[name]: value
            for name, value in fields.items()
            if name in WIRE_FIELDS
        }
    ).encode()


def messages(spark, values, first_offset=0, topic="air_raw", partition_no=0):
    """Create a DataFrame with one message per reading or raw value, at consecutive offsets."""
    encoded = [payload(value) if isinstance(value, dict) else value for value in values]
    rows = [
        (topic, partition_no, offset, b"ignored", value)
        for offset, value in enumerate(encoded, first_offset)
    ]
    return make_df(spark, rows[::-1], MESSAGE_SCHEMA)


def make_daily_cycle(n_hours, seed=0, baseline=0.04, amplitude=0.015, noise_std=0.002):
    rng = random.Random(seed)
    return [
        round(
            baseline
            + amplitude * math.sin(hour * math.pi / 12)
            + rng.gauss(0, noise_std),
            3,
        )
        for hour in range(n_hours)
    ]


def make_fleet_readings(lengths=(150, 40, 25, 2, 1)):
    """Return interleaved readings from several devices in arrival order, including late, duplicate and invalid rows."""
    rows = [
        (hour, make_reading(hour, value, poc=None if device == 2 else str(device)))
        for device, length in enumerate(lengths)
        for hour, value in enumerate(make_daily_cycle(length, device))
    ]
    rows += [
        (20.5, make_reading(3, 0.05, poc="0")),
        (21.5, make_reading(3, 0.05, poc="0")),
        (22.5, make_reading(22, -999, poc="1")),
        (5.5, make_reading(5, "n/a", poc="0")),
        (30.5, make_reading(poc="1", time_gmt="24:00")),
        (31.5, make_reading(poc="1", date_gmt="0001-01-01")),
    ]
    return [
        fields | {"seq": 7 * i}
        for i, (_, fields) in enumerate(sorted(rows, key=lambda row: row[0]))
    ]


def make_scored_row(seq, device_id="a", minute=0, **overrides):
    row = {
        "seq": seq,
        "device_id": device_id,
        "event_time": START + timedelta(minutes=minute),
        "measurement": 0.0,
    }
    return row | dict.fromkeys(SCORE_FIELDS, 0.0) | overrides
