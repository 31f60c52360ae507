"""Settings shared by the loader, the detector and the monitors."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from plumewatch.model.config import ModelConfig
from plumewatch.schema import ALERT_THRESHOLD, DISPLAY_WINDOW, RAW_PARTITIONS
from plumewatch.sources.topics import (
    FolderTopics,
    KafkaTopics,
    Topics,
    parse_topic_names,
)

CLEANED_SUFFIX = "_cleaned"


@dataclass(frozen=True)
class Settings:
    """Pipeline configuration.

    Tables and, by default, checkpoints are stored under `work_folder`, as are topics when no broker is configured.

    Topic settings take a sequence or a comma-separated string. Consumers subscribe to all listed topics and
    producers write to the first. A micro-batch reads at most `messages_per_batch` messages, spread over
    `files_per_batch` files for file-backed topics. `starting_offsets` defaults to 'latest' for Kafka and
    'earliest' for file-backed topics. Raw topics have `raw_partitions` partitions unless overridden in
    `topic_partitions`, and are stored in the `raw_log` folder when file-backed.

    The detector reads the 'raw' or the 'cleaned' topics, starting from the offsets of `consumer_group` if set.
    """

    work_folder: str
    checkpoint_folder: str | None = None

    csv_path: str | None = None
    skip_header: bool = True
    csv_bytes_per_batch: int = 16 << 30

    raw_topics: str | Sequence[str] = "air_raw"
    enriched_topic: str | Sequence[str] = "air_enriched"
    raw_partitions: int = RAW_PARTITIONS
    topic_partitions: Mapping[str, int] = field(default_factory=dict)
    raw_log: str = "raw"
    bootstrap_servers: str | None = None
    kafka: Mapping[str, str] = field(default_factory=dict)
    starting_offsets: str | None = None
    messages_per_batch: int = 500_000
    files_per_batch: int = 64

    detector_input: str = "raw"
    consumer_group: str | None = None
    detector_interval_seconds: float = 10
    monitor_interval_seconds: float = 3
    stop_when_drained: bool = False
    fail_on_bad_message: bool = False

    alert_threshold: float = ALERT_THRESHOLD
    display_window: int = DISPLAY_WINDOW
    model: ModelConfig = ModelConfig()

    def __post_init__(self) -> None:
        if self.starting_offsets not in (None, "earliest", "latest"):
            raise ValueError("starting_offsets must be 'earliest' or 'latest'")
        if self.detector_input not in ("raw", "cleaned"):
            raise ValueError("detector_input must be 'raw' or 'cleaned'")

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file.

        Top-level keys map to fields; `[model]` and `[kafka]` are TOML tables. Unknown keys raise an error.
        """
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(**values | {"model": ModelConfig(**values.get("model", {}))})

    @property
    def starts_at_latest(self) -> bool:
        return (
            self.starting_offsets == "latest"
            if self.starting_offsets
            else bool(self.bootstrap_servers)
        )

    @property
    def inbox(self) -> str:
        return self.csv_path or f"{self.work_folder}/inbox"

    def table_folder(self, name: str) -> str:
        return f"{self.work_folder}/tables/{name}"

    def topic_folder(self, name: str) -> str:
        return f"{self.work_folder}/topics/{name}"

    def checkpoint(self, job: str) -> str:
        return f"{self.checkpoint_folder or self.work_folder + '/checkpoints'}/{job}"

    def partitions(self, topic: str) -> int:
        if topic in parse_topic_names(self.enriched_topic):
            return 1
        return self.topic_partitions.get(
            topic.removesuffix(CLEANED_SUFFIX), self.raw_partitions
        )

    def raw(self, spark: SparkSession) -> Topics:
        return self.topics(spark, self.raw_log, self.raw_topics)

    def cleaned(self, spark: SparkSession) -> Topics:
        """Return the deduplicated raw topics, which use a separate folder or, on Kafka, `CLEANED_SUFFIX`."""
        suffix = CLEANED_SUFFIX if self.bootstrap_servers else ""
        return self.topics(
            spark,
            "cleaned",
            [name + suffix for name in parse_topic_names(self.raw_topics)],
        )

    def detector_topics(self, spark: SparkSession) -> Topics:
        return self.raw(spark) if self.detector_input == "raw" else self.cleaned(spark)

    def enriched(self, spark: SparkSession) -> Topics:
        return self.topics(spark, "enriched", self.enriched_topic)

    def topics(
        self, spark: SparkSession, log_name: str, topic_names: str | Sequence[str]
    ) -> Topics:
        names = parse_topic_names(topic_names)
        if not self.bootstrap_servers:
            return FolderTopics(
                spark,
                self.topic_folder(log_name),
                names,
                self.files_per_batch,
                self.messages_per_batch,
            )
        partition_counts = {name: self.partitions(name) for name in names}
        return KafkaTopics(
            spark,
            self.bootstrap_servers,
            names,
            partition_counts,
            self.messages_per_batch,
            self.kafka,
        )
