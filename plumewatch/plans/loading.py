"""Ingestion queries for CSV files, messages, the raw topic and the reading store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.functions.fields import DEVICE_ID
from plumewatch.functions.routing import home_partition
from plumewatch.operators import readings
from plumewatch.operators.revisions import ReadingStore
from plumewatch.plans.replays import create_scratch_settings, prepare_csv_inbox
from plumewatch.schema import (
    LINE_ORDER,
    MESSAGE_ID,
    RAW_PARTITIONS,
    SCORE_FIELDS,
    SERIES_COLUMNS,
    TEXT_FIELDS,
    WIRE_FIELDS,
)
from plumewatch.sources.catalog import read_table
from plumewatch.sources.csv_files import (
    REJECT_SCHEMA,
    parse_lines,
    read_lines,
    validate_and_write_lines,
)
from plumewatch.sources.messages import (
    decode_messages,
    encode_messages,
    decode_readable_messages,
)
from plumewatch.sources.replay import Replay
from plumewatch.sources.storage import create_scratch_folder
from plumewatch.streaming.loader import Loader
from plumewatch.streaming.rehearsal import drain

KEY_VALUE_AS_STRINGS = ("string(msg_key) AS msg_key", "string(msg_value) AS msg_value")


def scan_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw and enriched CSV files into the 28 wire fields, with the file name and line number."""
    lines = read_lines(spark, prepare_csv_inbox(spark, data_dir).inbox)
    return parse_lines(lines).filter("readable").selectExpr(*LINE_ORDER, *WIRE_FIELDS)


def scan_enriched_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores from enriched CSV lines, with each line's device, event time and measurement."""
    lines = parse_lines(read_lines(spark, prepare_csv_inbox(spark, data_dir).inbox))
    scored = lines.filter(f"readable AND n_fields = {len(WIRE_FIELDS)}")
    return scored.selectExpr(*LINE_ORDER, *SERIES_COLUMNS, *SCORE_FIELDS)


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV lines before loading and return those that cannot be scored, with the rejection reason."""
    output_dir = create_scratch_folder(spark, "screening")
    validate_and_write_lines(
        read_table(spark, data_dir, "csv_lines"),
        f"{output_dir}/accepted",
        f"{output_dir}/rejected",
    )
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{output_dir}/rejected")


def load_csv_to_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the raw topic and return its messages with selected fields decoded."""
    settings = prepare_csv_inbox(spark, data_dir)
    Loader(spark, settings).load("all-files")
    fields = ("date_gmt", "time_gmt", "sample_measurement", "anomaly")
    return decode_messages(settings.raw(spark).read()).selectExpr(
        "partition_no", "msg_offset", *KEY_VALUE_AS_STRINGS, *fields
    )


def stream_load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay files into a watched directory in batches, restarting the loader for each, and return the load log."""
    settings = create_scratch_settings(spark)
    replay = Replay.of_lines(read_table(spark, data_dir, "csv_lines"), settings.inbox)
    loader = Loader(spark, settings)
    while not replay.finished:
        replay.release_batch()
        drain(loader)
    return loader.record.read()


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored reading to the raw topic, using `seq` as the offset, and return the topic's messages."""
    settings = create_scratch_settings(spark)
    topics = settings.raw(spark)
    stored_readings = read_table(spark, data_dir, "readings")
    with_offsets = stored_readings.withColumns(
        {"topic": F.lit(topics.names[0]), "msg_offset": F.col("seq")}
    )
    encode = partial(encode_messages, n_partitions=settings.partitions(topics.names[0]))
    topics.send_as_numbered(with_offsets, "stored-readings", encode)
    return topics.read().selectExpr("msg_offset", "partition_no", *KEY_VALUE_AS_STRINGS)


def decode_enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the readable enriched messages into the 28 wire fields."""
    messages = read_table(spark, data_dir, "enriched_messages")
    return decode_readable_messages(messages, TEXT_FIELDS).selectExpr(
        *MESSAGE_ID, *WIRE_FIELDS
    )


def route_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the routing table: each device's key, raw topic partition and reading count."""
    devices = (
        read_table(spark, data_dir, "readings")
        .groupBy(F.expr(DEVICE_ID).alias("device_id"))
        .count()
    )
    partition_sql = f"{home_partition('device_id', RAW_PARTITIONS)} AS partition_no"
    return devices.selectExpr("device_id", partition_sql, "count AS n_readings")


def split_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored reading with its device key, parsed time and measurement, and rejection reason if invalid."""
    return readings.validate_readings(read_table(spark, data_dir, "readings")).select(
        "seq", *SERIES_COLUMNS, "reason"
    )


def to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert text readings into the typed, numbered per-device time series used as model input."""
    return readings.to_series(read_table(spark, data_dir, "readings"))


def merge_revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into a store, upsert new and corrected readings from CSV, and return the merged result."""
    store = ReadingStore(spark, create_scratch_folder(spark, "store"))
    store.load(read_table(spark, data_dir, "readings"))
    store.merge(read_table(spark, data_dir, "csv_lines"), "delivery")
    revision = F.ifnull("date_of_last_change", F.lit("")).alias("date_of_last_change")
    return store.read().select(*SERIES_COLUMNS, revision, "outcome")
