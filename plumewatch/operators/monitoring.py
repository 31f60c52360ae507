"""Monitoring views of scored readings: flags, charts, anomaly episodes and triage lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumewatch.functions.fields import is_flagged
from plumewatch.operators.ordered import WindowedRows, with_record_number
from plumewatch.schema import ALERT_THRESHOLD, DISPLAY_WINDOW

CHART_LINES = ("measurement", "error", "anomaly", "prediction")
AREA_CODES = ("state_code", "county_code", "site_num")
AREA_LEVELS = ("all", "state", "county", "site")


def get_display_windows(scored: DataFrame, size: int = DISPLAY_WINDOW) -> DataFrame:
    """Return each device's latest `size` rows by arrival, with `readings_since` counting the later readings.

    Each task applies the per-device limit before the shuffle, which avoids shuffling the full history and prevents skew.
    """
    recency_window = Window.partitionBy("device_id").orderBy(F.desc("seq"))
    recent = scored.withColumn("age", F.row_number().over(recency_window)).filter(
        F.col("age") <= size
    )
    return recent.selectExpr(*scored.columns, "age - 1 AS readings_since")


def recent_readings(scored: DataFrame, size: int = DISPLAY_WINDOW) -> DataFrame:
    """Return the display windows with each row's `record_number` in its device's full history."""
    device_counts = scored.groupBy(F.col("device_id").alias("counted")).count()
    recent = get_display_windows(scored, size).join(
        device_counts, F.expr("device_id <=> counted")
    )
    return recent.selectExpr(
        *scored.columns, "count - 1 - readings_since AS record_number", "readings_since"
    )


def chart_series(
    points: DataFrame, keys: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Unpivot rows with a position `x` to `(series, x, y)`: four lines plus 'flagged' markers on the measurement line."""
    with_flags = points.withColumns(
        {"flagged": F.col("measurement"), "is_flagged": is_flagged(threshold)}
    )
    long_df = with_flags.unpivot(
        [*keys, "x", "is_flagged"], [*CHART_LINES, "flagged"], "series", "y"
    )
    return long_df.filter(F.col("is_flagged") | (F.col("series") != "flagged")).select(
        *keys, "series", "x", "y"
    )


def device_charts(scored: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return the five chart series over each device's full history."""
    return chart_series(
        with_record_number(scored).withColumnRenamed("record_number", "x"),
        ["device_id"],
        threshold,
    )


def downsample_history(
    scored: DataFrame, n_slots: int = DISPLAY_WINDOW, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Bucket each device's rows evenly into at most `n_slots` chart points, preserving extremes and flag counts."""
    windowed = WindowedRows(scored)
    indexed = windowed.rows.withColumns({"x": windowed.position, "n": windowed.length})
    return indexed.groupBy(
        "device_id", F.expr(f"int(x * least(n, {n_slots}) div n)").alias("slot")
    ).agg(
        F.min("x").alias("first_x"),
        F.count("*").alias("n_readings"),
        F.min("measurement").alias("min_measurement"),
        F.max("measurement").alias("max_measurement"),
        F.avg("prediction").alias("mean_prediction"),
        F.max("error").alias("max_error"),
        F.max("anomaly").alias("max_anomaly"),
        F.count_if(is_flagged(threshold)).alias("n_flagged"),
    )


def anomaly_episodes(
    scored: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row per run of consecutive flagged readings, grouping by the last preceding unflagged reading."""
    windowed = WindowedRows(scored)
    flagged = is_flagged(threshold)
    df = windowed.rows.withColumn("is_last", windowed.position == windowed.length - 1)
    df = windowed.with_running_max(df, "last_calm_seq", F.when(~flagged, F.col("seq")))
    episodes = df.filter(flagged).groupBy("device_id", "last_calm_seq")
    return episodes.agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("n_readings"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.max("anomaly").alias("peak_anomaly"),
        F.min_by("measurement", F.struct(-F.col("anomaly"), "seq")).alias(
            "peak_measurement"
        ),
        F.bool_or("is_last").alias("is_open"),
    ).drop("last_calm_seq")


def anomaly_context(
    scored: DataFrame, max_distance: int = 5, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return readings within `max_distance` rows of a flag, with the nearest flag's `flag_seq` and signed `distance`."""
    windowed = WindowedRows(scored, before=max_distance, after=max_distance)
    flag = F.when(is_flagged(threshold), F.struct("place", "seq"))
    adjacent_flags = {
        "behind": F.last(flag, ignorenulls=True).over(
            windowed.window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "ahead": F.first(flag, ignorenulls=True).over(
            windowed.window.rowsBetween(1, max_distance)
        ),
    }
    df = windowed.own(
        windowed.rows.withColumn("place", windowed.position).withColumns(adjacent_flags)
    )
    next_is_nearer = F.expr(
        "behind IS NULL OR ahead.place - place < place - behind.place"
    )
    nearest = F.when(next_is_nearer, F.col("ahead")).otherwise(F.col("behind"))
    distance = F.col("place") - nearest["place"]
    context_df = df.filter(F.abs(distance) <= max_distance)
    return context_df.select(
        *scored.columns,
        nearest["seq"].alias("flag_seq"),
        distance.cast("int").alias("distance"),
    )


def top_anomalous_devices(
    scored: DataFrame, n_devices: int = 10, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the most-flagged devices per day. Each task keeps only its daily top N before the ranking shuffle."""
    daily = scored.groupBy(
        F.to_date("event_time").alias("event_date"), "device_id"
    ).agg(
        F.count("*").alias("n_readings"),
        F.count_if(is_flagged(threshold)).alias("n_flagged"),
        F.max("anomaly").alias("max_anomaly"),
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("n_flagged"), F.desc("max_anomaly"), "device_id"
    )
    ranked = daily.filter(F.col("n_flagged") > 0).withColumn(
        "day_rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("day_rank") <= n_devices).select(
        "event_date", "day_rank", *daily.columns[1:]
    )


def anomaly_rollup(scored: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Roll up per-device aggregates into monthly totals for the network and each state, county and site."""
    codes = [F.ifnull(code, F.lit("null")).alias(code) for code in AREA_CODES]
    month = F.trunc(F.to_date("event_time"), "month").alias("month_start")
    by_device = scored.groupBy(month, "device_id", *codes).agg(
        F.count("*").alias("rows"),
        F.count_if(is_flagged(threshold)).alias("flags"),
        F.sum("anomaly").alias("total"),
    )
    levels = [
        ["month_start", "device_id", *AREA_CODES[:depth]]
        for depth in range(len(AREA_LEVELS))
    ]
    by_area = by_device.groupingSets(levels, *levels[-1]).agg(
        *(F.sum(c).alias(c) for c in ("rows", "flags", "total"))
    )
    depth = sum(F.isnotnull(code).cast("int") for code in AREA_CODES)
    return by_area.groupBy(
        "month_start",
        F.get(F.lit(list(AREA_LEVELS)), depth).alias("area_level"),
        *AREA_CODES,
    ).agg(
        F.sum("rows").alias("n_readings"),
        F.count("*").alias("n_devices"),
        F.sum("flags").alias("n_flagged"),
        F.count_if(F.col("flags") > 0).alias("n_flagged_devices"),
        (F.sum("total") / F.sum("rows")).alias("mean_anomaly"),
    )
