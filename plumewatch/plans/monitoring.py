"""Monitoring and review queries over the archive of scored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumewatch.functions.fields import is_flagged
from plumewatch.operators import likelihood, monitoring, regions
from plumewatch.schema import SCORED_COLUMNS, SERIES_COLUMNS
from plumewatch.sources.catalog import read_table


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived readings with an anomaly score at or above the alert threshold."""
    flagged = read_table(spark, data_dir, "scored_readings").filter(is_flagged())
    return flagged.select("seq", *SERIES_COLUMNS, "prediction", "anomaly")


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's display window: its last 501 readings in arrival order."""
    return monitoring.recent_readings(
        read_table(spark, data_dir, "scored_readings")
    ).select("seq", *SCORED_COLUMNS)


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged readings within each device's display window."""
    display_windows = monitoring.get_display_windows(
        read_table(spark, data_dir, "scored_readings")
    )
    return display_windows.filter(is_flagged()).select(
        "seq", *SERIES_COLUMNS, "anomaly", "readings_since"
    )


def monitor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's full history as the five chart series, in long format."""
    return monitoring.device_charts(read_table(spark, data_dir, "scored_readings"))


def chart_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each device's full history to at most 501 chart points, preserving spikes and flags."""
    return monitoring.downsample_history(read_table(spark, data_dir, "scored_readings"))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged readings into episodes and return the span and peak of each."""
    return monitoring.anomaly_episodes(read_table(spark, data_dir, "scored_readings"))


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five readings before and after each anomaly, for review."""
    context = monitoring.anomaly_context(read_table(spark, data_dir, "scored_readings"))
    return context.select(
        "seq",
        "device_id",
        "flag_seq",
        "distance",
        "event_time",
        "measurement",
        "prediction",
        "anomaly",
    )


def top_anomalous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices with the most anomalies each day, for technicians to investigate."""
    return monitoring.top_anomalous_devices(
        read_table(spark, data_dir, "scored_readings")
    )


def anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly anomaly counts at the site, county, state and network levels."""
    return monitoring.anomaly_rollup(read_table(spark, data_dir, "scored_readings"))


def regional_anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalies linked within 25 km and 60 minutes, to distinguish regional pollution from a faulty sensor."""
    return regions.cluster_regional_events(
        read_table(spark, data_dir, "scored_readings")
    )


def anomaly_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unusual each device's last ten scores are against its last 8,000, to reduce noisy devices' alerts."""
    return likelihood.anomaly_likelihood(read_table(spark, data_dir, "scored_readings"))
