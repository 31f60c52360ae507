"""Data quality and profiling queries for model inputs and outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumewatch.operators import profiling, series_audits, topic_audits
from plumewatch.sources.catalog import read_table


def score_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deliveries, gaps and model state resets in the enriched readings."""
    return series_audits.score_chain_audit(
        read_table(spark, data_dir, "scored_readings")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck on one value, which a model quickly learns as normal, and count their flagged readings."""
    return series_audits.stuck_sensor_runs(
        read_table(spark, data_dir, "scored_readings")
    )


def arrival_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late, duplicate and corrected readings that each device's model would treat as new."""
    return series_audits.arrival_order_audit(read_table(spark, data_dir, "readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages, where a model would treat readings far apart in time as consecutive."""
    return series_audits.reading_gaps(read_table(spark, data_dir, "readings"))


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each device's messages use the expected key and partition, which message ordering depends on."""
    return topic_audits.audit_routing(read_table(spark, data_dir, "raw_messages"))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of devices and readings over a raw topic with 10, 20 or 100 partitions."""
    return topic_audits.compute_partition_load(read_table(spark, data_dir, "readings"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings that were lost, added, duplicated or changed between the CSV files and the raw topics."""
    lines = read_table(spark, data_dir, "csv_lines")
    messages = read_table(spark, data_dir, "raw_messages")
    return topic_audits.reconcile_load(lines, messages)


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag for every raw topic partition."""
    messages = read_table(spark, data_dir, "raw_messages")
    offsets = read_table(spark, data_dir, "group_offsets")
    return topic_audits.compute_consumer_lag(messages, offsets)


def approx_busy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-volume devices in the raw topics, which determine the detector's batch duration."""
    return topic_audits.find_heavy_hitter_devices(
        read_table(spark, data_dir, "raw_messages")
    )


def device_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every device with its latest metadata, reading count and time range. Each device needs its own model."""
    return profiling.device_catalog(read_table(spark, data_dir, "readings"))


def clipping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each pollutant's signal is clipped by the default input range of 0 to 0.1."""
    return profiling.clipping_report(read_table(spark, data_dir, "readings"))


def approx_encoder_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an input range per pollutant, using the 1st and 99th percentiles to exclude outliers."""
    return profiling.propose_encoder_ranges(read_table(spark, data_dir, "readings"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's score and error quantiles, as a basis for per-device alert thresholds."""
    return profiling.score_quantiles(read_table(spark, data_dir, "scored_readings"))


def approx_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active devices and the model count, which is cumulative because models never expire."""
    return profiling.estimate_model_counts(read_table(spark, data_dir, "readings"))
