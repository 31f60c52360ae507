"""Queries for model evaluation and threshold selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumewatch.operators import evaluation, faults
from plumewatch.sources.catalog import read_table


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's forecast error with a naive baseline that repeats the last measurement."""
    return evaluation.forecast_accuracy(read_table(spark, data_dir, "scored_readings"))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores and errors by model age, to show when a new device's alerts become reliable."""
    return evaluation.learning_curve(read_table(spark, data_dir, "scored_readings"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged readings, devices and episodes at each of the 40 possible alert thresholds."""
    return evaluation.threshold_sweep(read_table(spark, data_dir, "scored_readings"))


def compare_with_range_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each device's model flags with a baseline rule that flags values outside the recent range."""
    return evaluation.compare_with_range_rule(
        read_table(spark, data_dir, "scored_readings")
    )


def fault_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each labelled fault was detected, and the detection delay."""
    scored = read_table(spark, data_dir, "scored_readings")
    labels = read_table(spark, data_dir, "fault_labels")
    return faults.fault_detection_report(scored, labels)


def learn_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an alert threshold per pollutant from labelled faults and evaluate it against 0.7 on later readings."""
    scored = read_table(spark, data_dir, "scored_readings")
    labels = read_table(spark, data_dir, "fault_labels")
    return faults.learn_alert_threshold(scored, labels)
