"""Kafka topics and a file-backed substitute. Both expose the same message schema."""

from __future__ import annotations

import json
import operator
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.operators.skew import SLICE_COLUMN, SkewProfile
from plumewatch.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from plumewatch.session import cached, get_task_count
from plumewatch.sources.storage import HadoopFileSystem, materialize
from plumewatch.sources.tables import AppendTable

Offsets = dict[tuple[str, int], int]
BROKER_LATEST = -1
ROW_ID_BITS = 33
TOPIC_PARTITION_KEY = ("topic", "partition_no")
RECENT_FILES = 16


def parse_topic_names(topics: str | Sequence[str]) -> tuple[str, ...]:
    """Return the distinct topic names from a sequence or a comma-separated string."""
    names = tuple(
        dict.fromkeys(
            filter(None, map(str.strip, topics.split(",")))
            if isinstance(topics, str)
            else topics
        )
    )
    if not names:
        raise ValueError("the list of topics is empty")
    return names


def offsets_to_json(offsets: Offsets) -> str:
    """Serialize offsets in the JSON format of the Kafka source's `startingOffsets` option."""
    by_topic: dict[str, dict[int, int]] = {}
    for (topic, partition), offset in sorted(offsets.items()):
        by_topic.setdefault(topic, {})[partition] = offset
    return json.dumps(by_topic)


def offsets_from_json(text: str) -> Offsets:
    return {
        (topic, int(partition)): offset
        for topic, offsets in json.loads(text).items()
        for partition, offset in offsets.items()
    }


@dataclass(frozen=True)
class FolderTopics:
    """Topics backed by a Parquet message log. Reads cover all topics in `names`; writes default to the first.

    Each write is committed atomically, with file modification times in offset order, so a stream limited
    to `files_per_batch` still reads each partition in order. Files are sized so that `files_per_batch` files
    contain at most `messages_per_batch` messages.
    """

    spark: SparkSession
    folder: str
    names: tuple[str, ...]
    files_per_batch: int = 64
    messages_per_batch: int = 500_000

    def read(self) -> DataFrame:
        return self._log().read().filter(F.col("topic").isin(*self.names))

    def stream(self, start_offsets: Offsets | None = None) -> DataFrame:
        """Stream the topics from `start_offsets`. Partitions without an offset are read from the beginning."""
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        messages = reader.parquet(self._log().folder).filter(
            F.col("topic").isin(*self.names)
        )
        return (
            messages.filter(_start_offset_predicate(start_offsets))
            if start_offsets
            else messages
        )

    def recent(self) -> DataFrame:
        """Read a sample of files spread across the most recent writes."""
        log = self._log()
        folders = [
            log.path(version)
            for version in range(1, log.last_write() + 1)[-RECENT_FILES:]
        ] or [log.folder]
        parts = [
            part
            for folder in folders
            for part in log.files.matching(f"{folder}/part-*")
        ]
        sample = self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            *parts[:: len(parts) // RECENT_FILES + 1] or folders[:1]
        )
        return sample.filter(F.col("topic").isin(*self.names))

    def limited_to(self, max_messages: int) -> FolderTopics:
        """Return a copy limited to `max_messages` per micro-batch, with a minimum of one file per batch."""
        max_file_rows = (
            self.recent()
            .groupBy("_metadata.file_path")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        n_files = max(
            1,
            min(
                self.files_per_batch,
                max_messages // (max_file_rows or self._messages_per_file),
            ),
        )
        return replace(
            self,
            files_per_batch=n_files,
            messages_per_batch=n_files * self._messages_per_file,
        )

    def resume(
        self, checkpoint: str, get_initial_offsets: Callable[[], Offsets] | None = None
    ) -> DataFrame:
        """Stream from the checkpoint's initial offsets, which default to the end offsets at the first run.

        The offsets are persisted with the checkpoint so that a replayed batch contains the same messages.
        """
        fs = HadoopFileSystem(self.spark, checkpoint)
        offsets_path = f"{checkpoint}/starting_offsets.json"
        if not fs.exists(offsets_path):
            fs.write_text(
                offsets_path,
                offsets_to_json((get_initial_offsets or self.end_offsets)()),
            )
        return self.stream(offsets_from_json(fs.read_text(offsets_path)))

    def end_offsets(self) -> Offsets:
        """Return the offset after the last message of each partition."""
        return {
            key: offset
            for key, offset in self._all_end_offsets(self._log()).items()
            if key[0] in self.names
        }

    def send(
        self,
        df: DataFrame,
        value: Column,
        order_by: Sequence[str],
        write_name: str,
        partitioned_by_key: bool = False,
    ) -> None:
        """Append one message per row. Idempotent per `write_name`.

        `df` must have `partition_no` and `msg_key`; `topic` is optional. `value` is evaluated after the shuffle, and
        offsets are contiguous. Files are ordered by `order_by`, so each spans all topic partitions. If `df` is
        already cached and partitioned by key (`partitioned_by_key`), the shuffle is skipped and only per-key
        ordering is preserved.
        """
        log = self._log()
        if log.has(write_name):
            return
        df = _with_topic(df, self.names[0])
        # Range boundaries are resampled on every action, so cache to keep the partitioning stable.
        cache_context = (
            nullcontext(df)
            if partitioned_by_key
            else cached(df.repartitionByRange(get_task_count(self.spark), *order_by))
        )
        with cache_context as partitioned:
            messages, end_offsets = _with_offsets(
                partitioned, order_by, self._all_end_offsets(log)
            )
            with log.writing(
                write_name, end_offsets=offsets_to_json(end_offsets)
            ) as staging_path:
                self._write_in_order(
                    messages.withColumn("msg_value", value), staging_path
                )

    def send_as_numbered(
        self,
        df: DataFrame,
        write_name: str,
        encode: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows with preassigned topics and offsets. The offsets must follow those already in the log.

        Rows must be complete messages unless `encode` is given to convert them after the shuffle.
        """
        log = self._log()
        if log.has(write_name):
            return
        sorted_df = df.repartitionByRange("msg_offset").sortWithinPartitions(
            "msg_offset"
        )
        with log.writing(write_name) as staging_path:
            self._write_in_order(
                encode(sorted_df) if encode else sorted_df, staging_path
            )

    @property
    def _messages_per_file(self) -> int:
        return max(1, self.messages_per_batch // self.files_per_batch)

    def _write_in_order(self, messages: DataFrame, folder: str) -> None:
        messages.selectExpr(*MESSAGE_COLUMNS).write.option(
            "maxRecordsPerFile", self._messages_per_file
        ).parquet(folder)
        HadoopFileSystem(self.spark, folder).stamp_in_order(folder)

    def _log(self) -> AppendTable:
        return AppendTable(self.spark, self.folder, MESSAGE_SCHEMA)

    @staticmethod
    def _all_end_offsets(log: AppendTable) -> Offsets:
        if offsets_json := log.last_note().get("end_offsets"):
            return offsets_from_json(offsets_json)
        if not log.files.matching(f"{log.folder}/[^_]*"):
            return {}
        end_offsets = (
            log.read().groupBy("topic", "partition_no").agg(F.max("msg_offset") + 1)
        )
        return {
            (topic, partition): offset
            for topic, partition, offset in end_offsets.collect()
        }


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector. `client_options` are unprefixed client properties."""

    spark: SparkSession
    bootstrap_servers: str
    names: tuple[str, ...]
    n_partitions: Mapping[str, int]
    messages_per_batch: int | None = None
    client_options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        return (
            self._client()
            | {"subscribe": ",".join(self.names), "startingOffsets": starting_offsets}
            | rate_limit
        )

    def sink_options(self) -> dict[str, str]:
        """Return options for an idempotent producer with `acks=all`, so retries cannot duplicate or reorder."""
        return {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        } | self._client()

    def read(self) -> DataFrame:
        return from_kafka_columns(
            self.spark.read.load(format="kafka", **self.source_options("earliest"))
        )

    def stream(self, start_offsets: Offsets | None = None) -> DataFrame:
        return self._stream(
            offsets_to_json(start_offsets) if start_offsets else "earliest"
        )

    def resume(
        self, checkpoint: str, get_initial_offsets: Callable[[], Offsets] | None = None
    ) -> DataFrame:
        """Stream from the initial offsets, or 'latest' by default. The connector persists them in the checkpoint."""
        return self._stream(
            offsets_to_json(get_initial_offsets()) if get_initial_offsets else "latest"
        )

    def recent(self) -> DataFrame:
        """Read all messages, since Kafka retention already limits them to recent ones."""
        return self.read()

    def limited_to(self, max_messages: int) -> KafkaTopics:
        return replace(
            self,
            messages_per_batch=min(
                max_messages, self.messages_per_batch or max_messages
            ),
        )

    def end_offsets(self) -> Offsets:
        """Return `BROKER_LATEST` for each partition. Kafka resolves the actual offsets when the stream starts."""
        return {
            (topic, partition): BROKER_LATEST
            for topic in self.names
            for partition in range(self.n_partitions[topic])
        }

    def send(
        self,
        df: DataFrame,
        value: Column,
        order_by: Sequence[str],
        write_name: str,
        partitioned_by_key: bool = False,
    ) -> None:
        """Write messages with at-least-once semantics. Kafka cannot deduplicate by `write_name`."""
        df = _with_topic(df, self.names[0])
        for slice_df in (
            [df] if partitioned_by_key else split_into_ordered_slices(df, order_by)
        ):
            to_kafka_columns(slice_df, value, order_by, partitioned_by_key).write.save(
                format="kafka", **self.sink_options()
            )

    def _stream(self, starting_offsets: str) -> DataFrame:
        return from_kafka_columns(
            self.spark.readStream.load(
                format="kafka", **self.source_options(starting_offsets)
            )
        )

    def _client(self) -> dict[str, str]:
        options = {"bootstrap.servers": self.bootstrap_servers, **self.client_options}
        return {f"kafka.{name}": str(value) for name, value in options.items()}


Topics = FolderTopics | KafkaTopics


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select(
        "topic", F.col("partition").cast("bigint"), "offset", "key", "value"
    ).toDF(*MESSAGE_COLUMNS)


def to_kafka_columns(
    df: DataFrame,
    value: Column,
    order_by: Sequence[str],
    partitioned_by_key: bool = False,
) -> DataFrame:
    """Partition by key, sort within partitions and select the Kafka sink columns.

    Kafka only guarantees ordering per producer, so all rows for a key must be written by the same task.
    """
    partitioned = df if partitioned_by_key else df.repartition("msg_key")
    return partitioned.sortWithinPartitions(*order_by).select(
        "topic",
        F.col("partition_no").cast("int").alias("partition"),
        F.col("msg_key").alias("key"),
        value.alias("value"),
    )


def split_into_ordered_slices(
    df: DataFrame, order_by: Sequence[str]
) -> list[DataFrame]:
    """Split rows into slices to be sent sequentially, so that a hot key does not overload a single task."""
    skew_profile = SkewProfile.take(df, ["msg_key"])
    if not skew_profile.hot:
        return [df]
    sliced, n_slices, _ = skew_profile.cut(df, order_by, skew_profile.task_rows)
    staged = materialize(sliced, SLICE_COLUMN)
    return [
        staged.filter(F.col(SLICE_COLUMN) == slice_no).drop(SLICE_COLUMN)
        for slice_no in range(n_slices)
    ]


def _with_topic(df: DataFrame, default_topic: str) -> DataFrame:
    return df if "topic" in df.columns else df.withColumn("topic", F.lit(default_topic))


def _with_offsets(
    df: DataFrame, order_by: Sequence[str], end_offsets: Offsets
) -> tuple[DataFrame, Offsets]:
    """Return the rows with `msg_offset` added, along with `end_offsets`, which is updated in place.

    After sorting, each task has one contiguous range of row IDs per topic partition, so adding one delta per range
    converts row IDs to offsets. The deltas are embedded in the plan as a literal, because a join could shuffle
    the rows and break the file order.
    """
    row_counts = sorted(
        df.groupBy(F.spark_partition_id(), *TOPIC_PARTITION_KEY).count().collect()
    )
    deltas = [
        defaultdict(dict) for _ in range(row_counts[-1][0] + 1 if row_counts else 0)
    ]
    next_ids = [task << ROW_ID_BITS for task in range(len(deltas))]
    for task, topic, partition, n_rows in row_counts:
        first_offset = end_offsets.get((topic, partition), 0)
        deltas[task][topic][partition] = first_offset - next_ids[task]
        end_offsets[topic, partition] = first_offset + n_rows
        next_ids[task] += n_rows
    lookup = F.from_json(
        F.lit(json.dumps(deltas)), "array<map<string, map<string, bigint>>>"
    )
    delta = lookup[F.shiftright("row_id", ROW_ID_BITS).cast("int")][F.col("topic")][
        F.col("partition_no").cast("string")
    ]
    with_ids = df.sortWithinPartitions(*TOPIC_PARTITION_KEY, *order_by).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    return (
        with_ids.sortWithinPartitions(*order_by, "row_id").withColumn(
            "msg_offset", F.col("row_id") + delta
        ),
        end_offsets,
    )


def _start_offset_predicate(start_offsets: Offsets) -> Column:
    """Build a predicate that filters out messages before `start_offsets`.

    Uses only simple comparisons, so predicate pushdown can skip earlier data using Parquet statistics.
    """
    topic = F.col("topic")
    partition = F.col("partition_no")
    names = sorted({name for name, _ in start_offsets})
    predicates = [~topic.isin(names)]
    for name in names:
        partition_ids = sorted(
            partition_id
            for topic_name, partition_id in start_offsets
            if topic_name == name
        )
        gaps = [
            partition.between(low + 1, high - 1)
            for low, high in pairwise(partition_ids)
            if high > low + 1
        ]
        offset_filters = [
            (partition == partition_id)
            & (F.col("msg_offset") >= start_offsets[name, partition_id])
            for partition_id in partition_ids
        ]
        predicates += [
            (topic == name) & condition
            for condition in (
                partition < partition_ids[0],
                partition > partition_ids[-1],
                *gaps,
                *offset_filters,
            )
        ]
    while len(predicates) > 1:
        predicates = [reduce(operator.or_, pair) for pair in batched(predicates, 2)]
    return predicates[0]
