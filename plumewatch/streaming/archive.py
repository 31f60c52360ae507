"""Archive the enriched topic to a typed table, partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumewatch.schema import (
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    SCORE_FIELDS,
    SCORE_SCHEMA,
    SERIES_SCHEMA,
)
from plumewatch.sources.messages import decode_messages
from plumewatch.streaming.dead_letters import FAULT_TEXT, rejected_messages
from plumewatch.streaming.job import EnrichedConsumer

COLUMNS = (
    *MESSAGE_ID,
    "device_id",
    "event_date",
    "event_time",
    "measurement",
    *SCORE_FIELDS,
)


class Archiver(EnrichedConsumer):
    """Appends every valid message to its event date partition, however late it arrives.

    Rebalancing limits the number of files while still splitting skewed dates. Invalid messages are quarantined
    in the null date partition, so valid and invalid messages share one parse and one commit.
    """

    name = "archive"

    def start(self) -> StreamingQuery:
        is_valid = F.isnull("reason")
        on_invalid = (
            F.raise_error(F.expr(FAULT_TEXT))
            if self.settings.fail_on_bad_message
            else F.col("reason")
        )
        reason = F.when(~is_valid, on_invalid.cast("string")).alias("reason")
        raw_columns = (
            F.when(~is_valid, F.col(name)).alias(name)
            for name in ("msg_key", "msg_value")
        )
        decoded_df = decode_messages(self.messages()).withColumn(
            "event_date", F.when(is_valid, F.to_date("event_time"))
        )
        rebalanced_df = decoded_df.select(*COLUMNS, *raw_columns, reason).hint(
            "rebalance", "event_date"
        )
        return self.into_parquet(
            rebalanced_df, self.settings.table_folder(self.name), "event_date"
        )

    def read(self) -> DataFrame:
        return self._stored().filter("event_date IS NOT NULL").select(*COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the invalid messages with their original bytes and rejection reason."""
        return rejected_messages(self._stored().filter("event_date IS NULL"))

    def _stored(self) -> DataFrame:
        schema = f"{MESSAGE_SCHEMA}, {SERIES_SCHEMA}, {SCORE_SCHEMA}, reason string, event_date date"
        return self.spark.read.schema(schema).parquet(
            self.settings.table_folder(self.name)
        )
