"""Profile the device fleet to choose encoder ranges and alert thresholds and to size the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumewatch.functions.encoders import bucket
from plumewatch.model.config import ModelConfig
from plumewatch.operators.readings import validate_readings, get_valid_readings

DESCRIPTIVE_COLUMNS = (
    "parameter_name",
    "units_of_measure",
    "method_name",
    "latitude",
    "longitude",
)


def device_catalog(readings: DataFrame) -> DataFrame:
    """Return each device's reading counts, time range and latest non-empty value of each descriptive column."""
    valid_time = F.when(F.isnull("reason"), F.col("event_time"))
    latest = (
        F.max_by(name, F.when(F.col(name) != "", F.col("seq"))).alias(name)
        for name in DESCRIPTIVE_COLUMNS
    )
    by_device = validate_readings(readings).groupBy("device_id")
    return by_device.agg(
        F.count("*").alias("n_readings"),
        F.count(valid_time).alias("n_usable"),
        F.min(valid_time).alias("first_time"),
        F.max(valid_time).alias("last_time"),
        *latest,
    )


def clipping_report(
    readings: DataFrame, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Count readings outside the model's input range and encoder buckets in use, per pollutant and unit."""
    value = F.col("measurement")
    by_pollutant = get_valid_readings(readings).groupBy(
        "parameter_code", "units_of_measure"
    )
    return by_pollutant.agg(
        F.count("*").alias("n_readings"),
        F.count_if(value < config.range_min).alias("n_below"),
        F.count_if(value > config.range_max).alias("n_above"),
        F.count_distinct(F.expr(bucket("measurement", config)))
        .cast("int")
        .alias("n_buckets"),
        F.min(value).alias("min_measurement"),
        F.max(value).alias("max_measurement"),
    )


def propose_encoder_ranges(
    readings: DataFrame, tail_fraction: float = 0.01, accuracy: int = 10_000
) -> DataFrame:
    """Propose per-pollutant input ranges excluding `tail_fraction` at each end. Relative rank error <= 1 / accuracy."""
    quantiles = F.percentile_approx(
        "measurement", [tail_fraction, 0.5, 1 - tail_fraction], accuracy
    )
    by_pollutant = get_valid_readings(readings).groupBy("parameter_code")
    return by_pollutant.agg(
        F.count("*").alias("n_readings"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(
                ("range_min", "median_measurement", "range_max")
            )
        ),
    )


def score_quantiles(scored: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate each device's median and 99th percentile of anomaly and error. Relative rank error <= 1 / accuracy."""
    estimates = (
        F.percentile_approx(score, [0.5, 0.99], accuracy)[index].alias(
            f"{score}_{suffix}"
        )
        for score in ("anomaly", "error")
        for index, suffix in enumerate(("p50", "p99"))
    )
    return scored.groupBy("device_id").agg(F.count("*").alias("n_readings"), *estimates)


def estimate_model_counts(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily and cumulative distinct device counts. The standard error is 0.8% at 14 bits.

    A single pass builds one HyperLogLog sketch per day, so the cumulative union processes only one row per day.
    """
    by_day = get_valid_readings(readings).groupBy(
        F.to_date("event_time").alias("event_date")
    )
    sketches = by_day.agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg("device_id", precision_bits).alias("seen"),
    )
    cumulative_window = Window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "event_date",
        "n_readings",
        F.hll_sketch_estimate("seen").alias("active_devices"),
        F.hll_sketch_estimate(F.hll_union_agg("seen").over(cumulative_window)).alias(
            "known_devices"
        ),
    )
