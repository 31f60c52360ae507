"""Summary tables maintained by streaming aggregations, which partially aggregate hot keys before the shuffle."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumewatch.functions.fields import is_flagged
from plumewatch.schema import ARRIVAL_ORDER, SERIES_SCHEMA
from plumewatch.settings import Settings
from plumewatch.sources.messages import decode_usable_messages
from plumewatch.sources.tables import KeyedTable
from plumewatch.streaming.job import EnrichedConsumer

COUNTS_SCHEMA = "n_readings bigint, n_flagged bigint"
STATUS_SCHEMA = f"{SERIES_SCHEMA}, anomaly double, prediction_next double, newest_time timestamp_ntz, {COUNTS_SCHEMA}"
WINDOW_SCHEMA = f"window_start timestamp_ntz, parameter_code string, {COUNTS_SCHEMA}, mean_anomaly double, max_anomaly double"


class DeviceStatusSummary(EnrichedConsumer):
    """Upserts each device's latest message (by arrival order) and running totals into `table`."""

    name = "device_status"

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        super().__init__(spark, settings)
        self.table = KeyedTable(
            spark, settings.table_folder(self.name), STATUS_SCHEMA, ["device_id"]
        )

    def start(self) -> StreamingQuery:
        latest = F.max_by(
            F.struct("event_time", "measurement", "anomaly", "prediction_next"),
            F.struct(*ARRIVAL_ORDER),
        )
        by_device = decode_usable_messages(self.messages()).groupBy("device_id")
        status_df = by_device.agg(
            latest.alias("last"),
            F.max("event_time").alias("newest_time"),
            F.count("*").alias("n_readings"),
            F.count_if(is_flagged(self.settings.alert_threshold)).alias("n_flagged"),
        )
        output_df = status_df.select(
            "device_id", "last.*", "newest_time", "n_readings", "n_flagged"
        )
        return self.for_each_batch(output_df, self.table.upsert, "update")


class WindowSummary(EnrichedConsumer):
    """Upserts totals per pollutant and event-time window into `table`. No watermark is set, so all late data counts."""

    name = "window_summary"

    def __init__(
        self, spark: SparkSession, settings: Settings, window_minutes: int = 10
    ) -> None:
        super().__init__(spark, settings)
        self.window_minutes = window_minutes
        key_columns = ["window_start", "parameter_code"]
        self.table = KeyedTable(
            spark, settings.table_folder(self.name), WINDOW_SCHEMA, key_columns
        )

    def start(self) -> StreamingQuery:
        window_start = F.window("event_time", f"{self.window_minutes} minutes")[
            "start"
        ].alias("window_start")
        by_window = decode_usable_messages(self.messages()).groupBy(
            window_start, "parameter_code"
        )
        totals_df = by_window.agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_flagged(self.settings.alert_threshold)).alias("n_flagged"),
            F.avg("anomaly").alias("mean_anomaly"),
            F.max("anomaly").alias("max_anomaly"),
        )
        return self.for_each_batch(totals_df, self.table.upsert, "update")
