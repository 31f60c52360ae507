"""Stage stored tables as input files and topics for the jobs, without adding or changing rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from plumewatch.schema import ARRIVAL_ORDER, MESSAGE_COLUMNS
from plumewatch.settings import Settings
from plumewatch.sources.catalog import read_table
from plumewatch.sources.csv_files import write_lines
from plumewatch.sources.replay import ROWS_PER_BATCH, Replay
from plumewatch.sources.storage import create_scratch_folder


def create_scratch_settings(spark: SparkSession) -> Settings:
    """Create default settings in a new scratch directory, with streams that stop once all input is processed."""
    return Settings(create_scratch_folder(spark, "run"), stop_when_drained=True)


def prepare_csv_inbox(spark: SparkSession, data_dir: str) -> Settings:
    """Write the `csv_lines` table as files to a scratch inbox and return settings that point to it."""
    settings = create_scratch_settings(spark)
    write_lines(read_table(spark, data_dir, "csv_lines"), settings.inbox)
    return settings


def prepare_topic_replay(
    spark: SparkSession,
    data_dir: str,
    topic_kind: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> tuple[Settings, Replay]:
    """Return settings that subscribe to all topics in the stored 'raw' or 'enriched' messages, and an ordered replay."""
    settings = create_scratch_settings(spark)
    messages = read_table(spark, data_dir, f"{topic_kind}_messages").selectExpr(
        *MESSAGE_COLUMNS
    )
    topic_counts = dict(messages.groupBy("topic").count().collect())
    if topic_counts:
        settings = replace(
            settings,
            **{
                "raw_topics" if topic_kind == "raw" else "enriched_topic": sorted(
                    topic_counts
                )
            },
        )
    replay = Replay.of_rows(
        messages,
        sum(topic_counts.values()),
        ARRIVAL_ORDER,
        settings.topic_folder(topic_kind),
        rows_per_batch,
    )
    return replace(settings, files_per_batch=replay.files_per_batch), replay
