"""Audits of the raw topics: routing, partition balance, consumer lag and reconciliation with the source files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.functions.fields import DEVICE_ID
from plumewatch.functions.routing import home_partition, partition_of_hash, string_hash
from plumewatch.schema import RAW_PARTITIONS, SERIES_COLUMNS
from plumewatch.sources.csv_files import parse_usable_lines
from plumewatch.sources.messages import decode_readable_messages, decode_usable_messages

SKETCH_SLOTS_PER_SHARE = 50


def _sum_or_zero(column: Column | str) -> Column:
    return F.ifnull(F.sum(column), F.lit(0))


def audit_routing(messages: DataFrame, n_partitions: int = RAW_PARTITIONS) -> DataFrame:
    """Count each device's messages with the wrong partition or key, either of which would break message ordering."""
    has_expected_key = F.col("msg_key").eqNullSafe(F.col("device_id").cast("binary"))
    partition_counts = (
        decode_readable_messages(messages)
        .groupBy("device_id", "topic", "partition_no")
        .agg(
            F.count("*").alias("sent"), F.count_if(~has_expected_key).alias("wrong_key")
        )
        .withColumn("home_partition", F.expr(home_partition("device_id", n_partitions)))
    )
    return partition_counts.groupBy("device_id", "home_partition").agg(
        F.sum("sent").alias("n_messages"),
        F.count("*").alias("n_lanes"),
        _sum_or_zero(
            F.when(F.col("partition_no") != F.col("home_partition"), F.col("sent"))
        ).alias("n_misrouted"),
        F.sum("wrong_key").alias("n_wrong_key"),
    )


def compute_partition_load(
    readings: DataFrame,
    candidate_counts: Sequence[int] = (10, 20, 100),
    current_count: int = RAW_PARTITIONS,
) -> DataFrame:
    """Count devices, readings and reassigned devices per partition for each candidate partition count."""
    n_partitions_col = F.explode(F.lit(list(candidate_counts))).alias("n_partitions")
    devices = readings.groupBy(F.expr(DEVICE_ID).alias("key")).count()
    hashed = devices.selectExpr("count", f"{string_hash('key')} AS key_hash").select(
        "*", n_partitions_col
    )
    routed = hashed.withColumn(
        "partition_no", F.expr(partition_of_hash("key_hash", "n_partitions"))
    )
    all_partitions = (
        readings.sparkSession.range(1, numPartitions=1)
        .select(n_partitions_col)
        .withColumn(
            "partition_no", F.explode(F.expr("sequence(0L, n_partitions - 1L)"))
        )
    )
    return (
        routed.unionByName(all_partitions, allowMissingColumns=True)
        .groupBy("n_partitions", "partition_no")
        .agg(
            F.count("key_hash").alias("n_devices"),
            _sum_or_zero("count").alias("n_readings"),
            F.count_if(
                F.col("partition_no")
                != F.expr(partition_of_hash("key_hash", current_count))
            ).alias("n_moved"),
        )
    )


def compute_consumer_lag(messages: DataFrame, group_offsets: DataFrame) -> DataFrame:
    """Count consumed and pending messages for each consumer group and partition."""
    is_pending = F.col("msg_offset") >= F.col("next_offset")
    # An inner join lets Spark broadcast the offsets; the union then keeps partitions without messages.
    joined = messages.join(group_offsets, ["topic", "partition_no"])
    with_empty_partitions = joined.unionByName(group_offsets, allowMissingColumns=True)
    return with_empty_partitions.groupBy("consumer_group", "topic", "partition_no").agg(
        F.count_if(~is_pending).alias("n_consumed"),
        F.count_if(is_pending).alias("n_waiting"),
        F.min(F.when(is_pending, F.col("msg_offset"))).alias("first_waiting_offset"),
        F.min(F.when(is_pending, F.col("sent_at"))).alias("oldest_sent_at"),
    )


def reconcile_load(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each device's timestamps with readings lost, added, duplicated or changed between the files and the topic."""
    file_readings = parse_usable_lines(lines).select(
        *SERIES_COLUMNS, F.lit(True).alias("in_file")
    )
    topic_readings = decode_usable_messages(messages).select(
        *SERIES_COLUMNS, F.lit(False).alias("in_file")
    )
    in_files = F.col("lines") > 0
    in_topic = F.col("messages") > 0
    return (
        file_readings.unionByName(topic_readings)
        .groupBy(*SERIES_COLUMNS)
        .agg(
            F.count_if("in_file").alias("lines"),
            F.count_if(~F.col("in_file")).alias("messages"),
        )
        .withColumn("one_sided", in_files != in_topic)
        .groupBy("device_id", "event_time")
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "messages")),
            F.bool_or("one_sided").alias("differs"),
        )
        .groupBy("device_id")
        .agg(
            F.count_if(~in_topic).alias("n_files_only"),
            F.count_if(~in_files).alias("n_topic_only"),
            F.count_if(in_files & in_topic).alias("n_both"),
            F.count_if(in_files & (F.col("messages") > F.col("lines"))).alias(
                "n_sent_more"
            ),
            F.count_if(in_files & in_topic & F.col("differs")).alias("n_changed"),
        )
    )


def find_heavy_hitter_devices(
    messages: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find devices with an estimated `min_share` or more of the readable messages, in a single pass.

    The fixed-size frequent-items sketch has an error of at most 3.5 / slots of the total, under a tenth of `min_share`.
    """
    top_k = int(2 / min_share)
    summary = decode_readable_messages(messages).agg(
        F.expr(
            f"approx_top_k(device_id, {top_k}, {int(SKETCH_SLOTS_PER_SHARE / min_share)})"
        ).alias("top"),
        F.count("*").alias("total_messages"),
    )
    estimates = summary.select(F.inline("top"), "total_messages").toDF(
        "device_id", "est_messages", "total_messages"
    )
    return estimates.filter(
        F.col("est_messages") >= min_share * F.col("total_messages")
    )
