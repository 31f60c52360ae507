"""Store the latest revision of each reading by device and event time, with upserts from CSV deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.functions.fields import MEASUREMENT
from plumewatch.operators.readings import get_latest_revisions, get_valid_readings
from plumewatch.schema import LINE_ORDER, SERIES_SCHEMA, TEXT_FIELDS, TEXT_SCHEMA
from plumewatch.sources.csv_files import parse_usable_lines
from plumewatch.sources.tables import KeyedTable

KEY_COLUMNS = ["device_id", "event_time"]
CONTENT_COLUMNS = ["measurement", *TEXT_FIELDS]

# For valid readings these can be derived exactly from other columns. `time_length` distinguishes 5:00 from 05:00.
DERIVED_EXPRESSIONS = {
    "measurement": MEASUREMENT,
    "date_gmt": "left(string(event_time), 10)",
    "time_gmt": "right(left(string(event_time), 16), time_length)",
}
# Keep columns that repeat within a device adjacent, so they compress as a single run in the shuffle.
PER_READING_COLUMNS = [
    "date_of_last_change",
    "date_local",
    "time_local",
    "sample_measurement",
    "uncertainty",
    "qualifier",
]
SHUFFLE_COLUMNS = [
    "time_length",
    *(
        name
        for name in CONTENT_COLUMNS
        if name not in (*DERIVED_EXPRESSIONS, *PER_READING_COLUMNS)
    ),
    *PER_READING_COLUMNS,
]


class ReadingStore:
    """Table of current readings. `outcome` records each row's last write: 'kept' (initial load), 'inserted' or 'updated'."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{SERIES_SCHEMA}, {TEXT_SCHEMA}, outcome string"
        self._table = KeyedTable(spark, folder, schema, KEY_COLUMNS, bulk_changes=True)

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, readings: DataFrame) -> None:
        """Run the one-time initial load from a table of raw readings."""
        latest = _get_latest_versions(get_valid_readings(readings), ["seq"])
        self._table.upsert(latest.withColumn("outcome", F.lit("kept")), "first-load")

    def merge(
        self, lines: DataFrame, delivery_name: str, skip_header: bool = True
    ) -> None:
        """Upsert a CSV delivery. An incoming row replaces the stored row unless the stored revision date is later."""
        incoming = _get_latest_versions(
            parse_usable_lines(lines, skip_header), LINE_ORDER
        )
        revision = F.ifnull("date_of_last_change", F.lit(""))
        stored = self.read().select(*KEY_COLUMNS, revision.alias("stored_revision"))
        is_new = F.isnull("stored_revision")
        changes = incoming.join(stored, KEY_COLUMNS, "left").filter(
            is_new | (revision >= F.col("stored_revision"))
        )
        outcome = F.when(is_new, "inserted").otherwise("updated")
        self._table.upsert(
            changes.select(*KEY_COLUMNS, *CONTENT_COLUMNS, outcome.alias("outcome")),
            delivery_name,
        )


def _get_latest_versions(
    valid_df: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Return the full latest version of each reading. Derived columns skip the shuffle and are recomputed after it."""
    latest = get_latest_revisions(
        valid_df.withColumn("time_length", F.length("time_gmt")),
        arrival_order,
        SHUFFLE_COLUMNS,
    )
    return latest.withColumns(
        {name: F.expr(expr) for name, expr in DERIVED_EXPRESSIONS.items()}
    ).select(*KEY_COLUMNS, *CONTENT_COLUMNS)
