"""Parse and validate raw text readings into typed series for the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumewatch.functions.fields import (
    DEVICE_ID,
    EVENT_TIME,
    MEASUREMENT,
    REJECTION_REASON,
    with_series_columns,
)
from plumewatch.operators.ordered import with_record_number
from plumewatch.operators.skew import SkewProfile
from plumewatch.schema import SERIES_COLUMNS


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add the series columns and a rejection `reason`, which is null for valid readings."""
    return with_series_columns(readings).selectExpr(
        "*", f"{REJECTION_REASON} AS reason"
    )


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings that have a valid event time and measurement, with the series columns added."""
    return with_series_columns(readings).filter(
        "event_time IS NOT NULL AND measurement IS NOT NULL"
    )


def get_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return raw readings that have an invalid event time or measurement, with their rejection `reason`."""
    return validate_readings(
        readings.filter(f"{EVENT_TIME} IS NULL OR {MEASUREMENT} IS NULL")
    ).drop(*SERIES_COLUMNS)


def compute_device_sizes(readings: DataFrame) -> SkewProfile:
    """Build the device skew profile from the five code columns only, without parsing the readings."""
    return SkewProfile.take(
        readings.selectExpr(f"{DEVICE_ID} AS device_id"), ["device_id"]
    )


def to_series(readings: DataFrame) -> DataFrame:
    """Return valid readings, numbered per device in arrival order."""
    series = get_valid_readings(readings).select("seq", *SERIES_COLUMNS)
    numbered = with_record_number(series, census=compute_device_sizes(readings))
    return numbered.select(
        "seq", "device_id", "record_number", "event_time", "measurement"
    )


def get_latest_revisions(
    valid_df: DataFrame, arrival_order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by device and event time, keeping the latest revision's `columns`. Break ties by latest arrival."""
    sort_key = F.struct(F.ifnull("date_of_last_change", F.lit("")), *arrival_order)
    latest = valid_df.groupBy("device_id", "event_time").agg(
        F.max_by(F.struct(*columns), sort_key).alias("winner")
    )
    return latest.select("device_id", "event_time", "winner.*")
