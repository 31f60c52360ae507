"""Evaluate anomaly scores against fault labels reported by technicians.

Both operators avoid a per-device cross join between labels and readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumewatch.functions.fields import is_flagged
from plumewatch.functions.times import epoch_micros
from plumewatch.operators.evaluation import N_LEVELS, score_level
from plumewatch.operators.ordered import WindowedRows
from plumewatch.operators.skew import SkewProfile
from plumewatch.schema import ALERT_THRESHOLD

# Nested time block sizes, as log2 of microseconds: 1 microsecond, 4.5 minutes, 19 hours, 204 days, all time.
BLOCK_BITS = (0, 28, 36, 44, 62)
BLOCK_AGGREGATIONS = {"rows": "sum", "flags": "sum", "peak": "max", "first_flag": "min"}


def _normalize_label_periods(labels: DataFrame) -> DataFrame:
    """Set `ends_at` to `starts_at` where it is null or earlier than `starts_at`."""
    return labels.withColumn("ends_at", F.greatest("starts_at", "ends_at"))


def fault_detection_report(
    scored: DataFrame, labels: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the reading count, flagged count, maximum anomaly score and detection delay for each label.

    Readings are pre-aggregated into nested time blocks. Each label period is decomposed into the largest
    blocks it fully contains. These all lie in the parent blocks of its endpoints, which allows an equi-join.
    """
    periods = _normalize_label_periods(labels.distinct()).selectExpr(
        "*",
        f"{epoch_micros('starts_at')} AS first",
        f"{epoch_micros('ends_at')} AS last",
    )
    boundaries = _with_tiers(periods, BLOCK_BITS).withColumn(
        "parent", _explode_boundary_blocks("parent_bits")
    )
    blocks = _aggregate_blocks(scored, periods, threshold)

    def is_within_period(block: str, bits: str) -> Column:
        return F.expr(
            f"({block} << {bits}) >= first AND (({block} + 1) << {bits}) - 1 <= last"
        )

    same_parent = [
        F.col(f"label.{name}") == F.col(f"sums.{name}")
        for name in ("device_id", "bits", "parent")
    ]
    is_maximal_block = is_within_period("block", "sums.bits") & ~is_within_period(
        "sums.parent", "parent_bits"
    )
    label_blocks = boundaries.alias("label").join(
        blocks.alias("sums"), [*same_parent, is_maximal_block], "left"
    )
    return label_blocks.groupBy("label_id", "label.device_id", "fault_kind").agg(
        F.ifnull(F.sum("rows"), F.lit(0)).alias("n_readings"),
        F.ifnull(F.sum("flags"), F.lit(0)).alias("n_flagged"),
        F.max("peak").alias("max_anomaly"),
        F.expr("min(first_flag - first) div 1000000").alias("delay_seconds"),
    )


def _with_tiers(df: DataFrame, block_bits: Sequence[int]) -> DataFrame:
    tiers = ", ".join(
        f"struct({bits} AS bits, {parent} AS parent_bits)"
        for bits, parent in pairwise(block_bits)
    )
    return df.selectExpr("*", f"inline(array({tiers}))")


def _explode_boundary_blocks(bits: str | int) -> Column:
    return F.expr(
        f"explode(array_distinct(array(shiftright(first, {bits}), shiftright(last, {bits}))))"
    )


def _aggregate_blocks(
    scored: DataFrame, periods: DataFrame, threshold: float
) -> DataFrame:
    """Aggregate all readings into coarse blocks, and only those near a label boundary into fine blocks."""
    fine_bits = BLOCK_BITS[:3]
    coarse_bits = BLOCK_BITS[2:]
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in BLOCK_AGGREGATIONS.items()
    ]
    readings = (
        scored.withColumns(
            {"at": F.expr(epoch_micros("event_time")), "flagged": is_flagged(threshold)}
        )
        .selectExpr("*", "1L AS rows", "bigint(flagged) AS flags", "anomaly AS peak")
        .withColumn("first_flag", F.expr("if(flagged, at, NULL)"))
        .withColumn("stretch", F.shiftright("at", coarse_bits[0]))
    )
    boundary_blocks = periods.select(
        "device_id", _explode_boundary_blocks(coarse_bits[0]).alias("stretch")
    ).distinct()
    boundary_rows = readings.join(
        boundary_blocks, ["device_id", "stretch"], "left_semi"
    )
    coarse_df = readings.groupBy("device_id", "stretch").agg(
        F.min("at").alias("at"), *agg_exprs
    )
    tiered = _with_tiers(boundary_rows.select(coarse_df.columns), fine_bits).union(
        _with_tiers(coarse_df, coarse_bits)
    )
    block_keys = F.expr("at >> parent_bits").alias("parent"), F.expr(
        "at >> bits"
    ).alias("block")
    return tiered.groupBy("device_id", "bits", *block_keys).agg(*agg_exprs)


def learn_alert_threshold(
    scored: DataFrame,
    labels: DataFrame,
    train_share: float = 0.75,
    default_threshold: float = ALERT_THRESHOLD,
    n_levels: int = N_LEVELS,
) -> DataFrame:
    """Select the best-F1 threshold per pollutant, training on each device's earlier readings and testing on the rest."""
    by_arrival = WindowedRows(scored)
    readings = by_arrival.rows.select(
        "device_id",
        "event_time",
        "seq",
        "parameter_code",
        "anomaly",
        (by_arrival.position < by_arrival.length * train_share).alias("trains"),
    )
    counts = (
        _with_fault_flag(by_arrival.census.settle(readings), labels, by_arrival.census)
        .withColumns(
            {
                "level": score_level(F.col("anomaly"), n_levels),
                "by_default": is_flagged(default_threshold),
            }
        )
        .groupBy("parameter_code", "trains", "faulty", "level", "by_default")
        .count()
    )

    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def f1_score(split: Column, flagged: Column) -> Column:
        faulty = F.col("faulty")
        score = F.try_divide(
            2 * count_rows(split & flagged & faulty),
            count_rows(split & flagged) + count_rows(split & faulty),
        )
        return F.ifnull(score, F.lit(0.0))

    is_train = F.col("trains")
    meets_threshold = F.col("level") >= F.col("k")
    candidates = (
        counts.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n_levels))))
        .groupBy("parameter_code", "k")
        .agg(
            count_rows(is_train).alias("n_train"),
            count_rows(~is_train).alias("n_test"),
            (F.col("k") / n_levels).alias("threshold"),
            f1_score(is_train, meets_threshold).alias("train_f1"),
            f1_score(~is_train, meets_threshold).alias("test_f1"),
            f1_score(~is_train, F.col("by_default")).alias("default_test_f1"),
        )
    )
    rank_window = Window.partitionBy("parameter_code").orderBy(
        F.desc("train_f1"), F.desc("k")
    )
    return (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .drop("k", "rank")
    )


def _with_fault_flag(
    readings: DataFrame, labels: DataFrame, skew_profile: SkewProfile
) -> DataFrame:
    """Mark readings inside a label period as `faulty`, using a per-device running max of label end times."""
    labels_by_start = _normalize_label_periods(labels).groupBy(
        "device_id", F.col("starts_at").alias("event_time")
    )
    timeline = readings.unionByName(
        labels_by_start.agg(F.max("ends_at").alias("ends_at")), allowMissingColumns=True
    )
    timeline = timeline.withColumn("is_reading", F.isnotnull("seq"))
    by_time = WindowedRows(
        timeline, order=["event_time", "is_reading", "seq"], census=skew_profile
    )
    with_fault_end = by_time.with_running_max(
        by_time.rows, "faulty_until", F.col("ends_at")
    )
    faulty = F.ifnull(F.col("event_time") <= F.col("faulty_until"), F.lit(False))
    return with_fault_end.filter("is_reading").select(
        *readings.columns, faulty.alias("faulty")
    )
