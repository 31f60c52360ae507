"""Data quality checks for problems in a device's time series that a model would silently accept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumewatch.functions.fields import is_flagged
from plumewatch.functions.times import minutes_between
from plumewatch.operators.ordered import WindowedRows
from plumewatch.operators.readings import compute_device_sizes, get_valid_readings
from plumewatch.operators.skew import SkewProfile
from plumewatch.schema import ALERT_THRESHOLD, SCORE_FIELDS, SERIES_COLUMNS


def arrival_order_audit(readings: DataFrame) -> DataFrame:
    """Count each device's valid readings that arrived late, duplicated an earlier reading or corrected one."""
    profile = compute_device_sizes(readings)
    series = profile.settle(get_valid_readings(readings).select("seq", *SERIES_COLUMNS))
    by_arrival = WindowedRows(series, census=profile)
    with_lateness = by_arrival.with_running_max(
        by_arrival.rows, "newest", F.col("event_time")
    )
    with_lateness = with_lateness.selectExpr(
        *series.columns, f"{minutes_between('event_time', 'newest')} AS late_by"
    )

    by_time = WindowedRows(
        profile.settle(with_lateness),
        order=["event_time", "seq"],
        before=1,
        census=profile,
    )
    is_same_time = F.lag("event_time").over(by_time.window) == F.col("event_time")
    is_same_value = F.lag("measurement").over(by_time.window) == F.col("measurement")
    df = by_time.own(
        by_time.rows.withColumn("repeats", F.when(is_same_time, is_same_value))
    )
    return df.groupBy("device_id").agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("late_by") > 0).alias("n_late"),
        F.max("late_by").alias("max_late_minutes"),
        F.count_if("repeats").alias("n_repeated"),
        F.count_if(~F.col("repeats")).alias("n_corrected"),
    )


def reading_gaps(readings: DataFrame, factor: float = 2) -> DataFrame:
    """Find intervals between consecutive readings that exceed `factor` times the device's most frequent interval."""
    profile = compute_device_sizes(readings)
    times = profile.settle(
        get_valid_readings(readings).select("seq", "device_id", "event_time")
    )
    ordered = WindowedRows(times, order=["event_time", "seq"], before=1, census=profile)
    pairs = ordered.own(
        ordered.rows.withColumn("gap_start", F.lag("event_time").over(ordered.window))
    )
    minutes = F.expr(minutes_between("gap_start", "event_time"))
    intervals = pairs.select(
        "device_id",
        "gap_start",
        F.col("event_time").alias("gap_end"),
        minutes.alias("gap_minutes"),
    )
    intervals = intervals.filter(F.col("gap_minutes") > 0)
    most_frequent = F.min_by(
        "gap_minutes", F.struct(-F.col("count"), "gap_minutes")
    ).alias("usual_minutes")
    modes = (
        intervals.groupBy("device_id", "gap_minutes")
        .count()
        .groupBy("device_id")
        .agg(most_frequent)
    )
    return profile.join(intervals, modes, "gap_end").filter(
        F.col("gap_minutes") > factor * F.col("usual_minutes")
    )


def stuck_sensor_runs(
    scored: DataFrame, min_readings: int = 6, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Find each device's runs of identical measurements in event-time order, using the latest row per timestamp."""
    profile = SkewProfile.take(scored, ["device_id"])
    latest = scored.groupBy("device_id", "event_time").agg(
        F.max_by("measurement", "seq").alias("measurement"),
        F.max_by("anomaly", "seq").alias("anomaly"),
    )
    ordered = WindowedRows(
        profile.settle(latest), order=["event_time"], before=1, census=profile
    )
    previous = F.lag("measurement").over(ordered.window)
    df = ordered.rows.withColumn("continues", previous.eqNullSafe(F.col("measurement")))
    df = ordered.with_running_max(
        ordered.own(df), "started_at", F.when(~F.col("continues"), F.col("event_time"))
    )
    runs = df.groupBy("device_id", "started_at").agg(
        F.max("event_time").alias("ended_at"),
        F.min_by("measurement", "event_time").alias("measurement"),
        F.count("*").alias("n_readings"),
        F.count_if(is_flagged(threshold)).alias("n_flagged"),
    )
    return runs.filter(F.col("n_readings") >= min_readings)


def score_chain_audit(scored: DataFrame) -> DataFrame:
    """Find rows that are duplicates ('repeat'), follow missing rows ('gap') or follow a model reset ('reset').

    After deduplication, each row's `prediction` should equal the previous row's `prediction_next`.
    """
    dedup_cols = ["event_time", "measurement", *SCORE_FIELDS]
    by_content = WindowedRows(
        scored.select("seq", "device_id", *dedup_cols), order=[*dedup_cols, "seq"]
    )
    # Rows are sorted by content, so the running maximum holds this row's content and the lowest seq among its duplicates.
    first_occurrence = F.struct(*dedup_cols, F.bitwise_not("seq").alias("flipped_seq"))
    df = by_content.with_running_max(by_content.rows, "first_copy", first_occurrence)
    df = df.select(
        "seq",
        "device_id",
        *SCORE_FIELDS,
        F.bitwise_not("first_copy.flipped_seq").alias("first_seq"),
    )

    by_arrival = WindowedRows(
        by_content.census.settle(df), before=1, census=by_content.census
    )
    is_duplicate = F.col("first_seq") != F.col("seq")
    previous_forecast = F.lag(
        F.when(~is_duplicate, F.struct("seq", "prediction_next"))
    ).over(by_arrival.window)
    with_previous = by_arrival.own(
        by_arrival.rows.withColumn("link", previous_forecast)
    )
    df = by_arrival.with_running_max(with_previous, "before", F.col("link"))
    is_mismatch = F.col("prediction") != F.col("before.prediction_next")
    is_reset = (
        (F.col("prediction") == 0) & (F.col("error") == 0) & (F.col("anomaly") == 0)
    )
    return df.filter(is_duplicate | is_mismatch).select(
        "seq",
        "device_id",
        F.when(is_duplicate, "repeat")
        .when(is_reset, "reset")
        .otherwise("gap")
        .alias("finding"),
        F.when(is_duplicate, F.col("first_seq"))
        .otherwise(F.col("before.seq"))
        .alias("other_seq"),
    )
