"""Evaluation metrics for model forecasts and anomaly flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.functions.fields import is_flagged
from plumewatch.operators.ordered import WindowedRows, with_record_number
from plumewatch.schema import ALERT_THRESHOLD

N_LEVELS = 40


def score_level(anomaly: Column, n_levels: int = N_LEVELS) -> Column:
    """Return the largest k with `anomaly >= k / n_levels`, using that exact comparison to avoid rounding errors."""
    nearest = F.rint(anomaly * n_levels).cast("int")
    return nearest - (anomaly < nearest / n_levels).cast("int")


def _absolute_error() -> Column:
    return F.abs(F.col("prediction") - F.col("measurement"))


def forecast_accuracy(scored: DataFrame) -> DataFrame:
    """Compute forecast error metrics per device, with the MAE of a naive last-value baseline for comparison."""
    windowed = WindowedRows(scored, before=1)
    lagged = windowed.own(
        windowed.rows.withColumn("previous", F.lag("measurement").over(windowed.window))
    )
    abs_error = F.when(F.isnotnull("previous"), _absolute_error())
    return lagged.groupBy("device_id").agg(
        F.count("previous").alias("n_judged"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        F.max(abs_error).alias("max_miss"),
        F.avg(F.abs(F.col("measurement") - F.col("previous"))).alias("naive_mae"),
    )


def learning_curve(scored: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Aggregate scores and errors by pollutant and power-of-two record number band, excluding the two warm-up rows."""
    band_start = F.expr("shiftleft(1L, length(bin(record_number)) - 1)").alias(
        "band_start"
    )
    post_warmup = with_record_number(scored).filter(F.col("record_number") >= 2)
    return post_warmup.groupBy("parameter_code", band_start).agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("device_id").alias("n_devices"),
        F.avg("anomaly").alias("mean_anomaly"),
        F.count_if(is_flagged(threshold)).alias("n_flagged"),
        F.avg(_absolute_error()).alias("mae"),
    )


def threshold_sweep(scored: DataFrame, n_levels: int = N_LEVELS) -> DataFrame:
    """Count flagged readings, devices and episodes at every threshold k / n_levels.

    Rows are pre-aggregated into counts of transitions between score levels; a transition starts an
    episode at every threshold that it crosses upwards.
    """
    levels = scored.select(
        "seq", "device_id", score_level(F.col("anomaly"), n_levels).alias("level")
    )
    windowed = WindowedRows(levels, before=1)
    lagged = windowed.own(
        windowed.rows.withColumn("previous", F.lag("level", 1, 0).over(windowed.window))
    )
    transitions = (
        lagged.filter(F.col("level") > 0)
        .groupBy("device_id", "previous", "level")
        .count()
    )
    per_device = (
        transitions.withColumn("k", F.explode(F.sequence(F.lit(1), "level")))
        .groupBy("device_id", "k")
        .agg(
            F.sum("count").alias("n_flagged"),
            F.lit(1).alias("n_devices"),
            F.sum(F.when(F.col("previous") < F.col("k"), F.col("count"))).alias(
                "n_episodes"
            ),
        )
    )
    all_levels = scored.sparkSession.range(1, n_levels + 1, numPartitions=1).selectExpr(
        "int(id) AS k"
    )
    totals = (
        F.ifnull(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_flagged", "n_devices", "n_episodes")
    )
    by_level = per_device.unionByName(all_levels, allowMissingColumns=True).groupBy("k")
    return by_level.agg((F.col("k") / n_levels).alias("threshold"), *totals)


def compare_with_range_rule(
    scored: DataFrame, lookback: int = 48, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute a per-device confusion matrix of model flags against a rolling min/max rule.

    The rule flags measurements outside the range of the previous `lookback` readings.
    """
    windowed = WindowedRows(scored, before=lookback)
    window = windowed.window.rowsBetween(-lookback, -1)
    in_range = F.col("measurement").between(
        F.min("measurement").over(window), F.max("measurement").over(window)
    )
    evaluated = windowed.own(
        windowed.rows.withColumn(
            "by_rule", F.when(windowed.position >= lookback, ~in_range)
        )
    )
    model_flag = is_flagged(threshold)
    rule_flag = F.col("by_rule")
    return evaluated.groupBy("device_id").agg(
        F.count_if(model_flag & rule_flag).alias("n_both"),
        F.count_if(model_flag & ~rule_flag).alias("n_model_only"),
        F.count_if(~model_flag & rule_flag).alias("n_rule_only"),
        F.count_if(~model_flag & ~rule_flag).alias("n_neither"),
    )
