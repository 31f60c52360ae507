"""Base classes for streaming jobs: checkpointing, triggers, state store configuration and idempotent writes."""

from __future__ import annotations

import itertools
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumewatch.session import (
    SHUFFLE_PARTITIONS_SETTING,
    cached,
    session_defaults,
    get_task_count,
)
from plumewatch.settings import Settings
from plumewatch.sources.storage import require_shared_storage
from plumewatch.sources.topics import Topics

# State never expires, so keep it off-heap in RocksDB and upload only the changelog.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, str], object]


class StreamingJob(ABC):
    """A streaming job that resumes from its own checkpoint on restart."""

    name: str
    spark_defaults: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark, self.settings = spark, settings
        for folder in filter(None, (settings.work_folder, settings.checkpoint_folder)):
            require_shared_storage(spark, folder)

    @abstractmethod
    def start(self) -> StreamingQuery:
        """Start the streaming query. Stopping it leaves the Spark session running."""

    def wait_for(self, query: StreamingQuery) -> None:
        query.awaitTermination()

    @property
    def checkpoint(self) -> str:
        return self.settings.checkpoint(self.name)

    @property
    def interval_seconds(self) -> float:
        return self.settings.detector_interval_seconds

    def follow(self, topics: Topics) -> DataFrame:
        return (
            topics.resume(self.checkpoint)
            if self.settings.starts_at_latest
            else topics.stream()
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        mode: str = "append",
        has_state: bool = True,
    ) -> StreamingQuery:
        """Like `for_each_uncached_batch`, but cache each micro-batch so `write_batch` can reuse it without recomputing.

        The first batch of a run may be a replay, in which case all its writes are skipped. If `has_state` is true,
        that batch is materialized anyway, because computing it is what commits its state.
        """
        call_counter = itertools.count()

        def write_cached(batch_df: DataFrame, batch_name: str) -> None:
            with cached(batch_df):
                if has_state and next(call_counter) == 0:
                    batch_df.write.mode("append").format("noop").save()
                write_batch(batch_df, batch_name)

        return self.for_each_uncached_batch(stream_df, write_cached, mode)

    def for_each_uncached_batch(
        self, stream_df: DataFrame, write_batch: BatchWriter, mode: str = "append"
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and a batch name that is stable across replays."""

        def write_named_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(
                batch_df,
                f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
            )

        return self._launch(
            stream_df.writeStream.outputMode(mode).foreachBatch(write_named_batch)
        )

    def into_parquet(
        self, stream_df: DataFrame, folder: str, *partition_by: str
    ) -> StreamingQuery:
        """Append to Parquet using Spark's file sink, which commits every batch exactly once."""
        return self._launch(
            stream_df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", folder)
        )

    def state_store_settings(self) -> AbstractContextManager[None]:
        """Return a context manager that applies the Spark settings required to write and read this job's state."""
        partition_config = {SHUFFLE_PARTITIONS_SETTING: str(get_task_count(self.spark))}
        return session_defaults(
            self.spark,
            {**STATE_STORE_CONFIG, **partition_config, **self.spark_defaults},
        )

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.settings.stop_when_drained:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(self.interval_seconds * 1000)} milliseconds"
            )
        writer = writer.queryName(
            f"{self.name}-{zlib.crc32(self.checkpoint.encode()):08x}"
        )
        with self.state_store_settings():
            return writer.option("checkpointLocation", self.checkpoint).start()


class EnrichedConsumer(StreamingJob):
    """A job that consumes the enriched topic at the monitor's trigger interval, independently of the detector."""

    @property
    def interval_seconds(self) -> float:
        return self.settings.monitor_interval_seconds

    def messages(self) -> DataFrame:
        return self.follow(self.settings.enriched(self.spark))
