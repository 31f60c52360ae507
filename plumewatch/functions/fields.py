"""Parse the device id, event time and measurement from a reading's string fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.schema import ALERT_THRESHOLD, DEVICE_CODES

NUMBER_PATTERN = r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}\z"

# The five device codes, unmodified and joined with '-'. A null code becomes the string 'null'.
DEVICE_ID = (
    "concat_ws('-', "
    + ", ".join(f"ifnull({code}, 'null')" for code in DEVICE_CODES)
    + ")"
)

# The GMT date and time as a timestamp_ntz, or null if either is invalid.
EVENT_TIME = f"""
    CASE WHEN date_gmt || ' ' || time_gmt RLIKE r'{TIME_PATTERN}'
    THEN try_cast(date_gmt || ' ' || time_gmt AS timestamp_ntz) END"""

# The reason a parsed reading cannot be scored, or null if it is valid.
REJECTION_REASON = "CASE WHEN event_time IS NULL THEN 'bad_time' WHEN measurement IS NULL THEN 'bad_measurement' END"


def is_finite(value: str) -> str:
    """Check that a value is finite. This also rejects NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('inf')"


def parse_number(text: str) -> str:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces. Any other text yields null."""
    value = f"try_cast({text} AS double)"
    return f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' AND {is_finite(value)} THEN {value} END"


MEASUREMENT = parse_number("sample_measurement")


def is_flagged(threshold: float = ALERT_THRESHOLD) -> Column:
    """Check whether the row's anomaly score is at or above the threshold."""
    return F.expr(f"anomaly >= {float(threshold)}D")


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter on it, but does not inline generator output.
    """
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({struct_fields})))")


def with_series_columns(readings: DataFrame) -> DataFrame:
    """Add `device_id`, `event_time` and `measurement`; the last two are null where the text is invalid."""
    parsed = with_columns_evaluated_once(
        readings, event_time=EVENT_TIME, measurement=MEASUREMENT
    )
    return parsed.selectExpr("*", f"{DEVICE_ID} AS device_id")
