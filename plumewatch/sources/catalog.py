"""Catalog of the tables read by the built-in queries. Schemas are explicit, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumewatch.schema import MESSAGE_SCHEMA, SCORE_SCHEMA, TEXT_SCHEMA

SCHEMAS = {
    "readings": f"seq bigint, {TEXT_SCHEMA}",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "raw_messages": f"{MESSAGE_SCHEMA}, sent_at timestamp_ntz",
    "enriched_messages": f"{MESSAGE_SCHEMA}, sent_at timestamp_ntz",
    "scored_readings": (
        "seq bigint, device_id string, state_code string, county_code string, site_num string, parameter_code string, "
        f"latitude double, longitude double, event_time timestamp_ntz, measurement double, {SCORE_SCHEMA}"
    ),
    "fault_labels": (
        "label_id bigint, device_id string, starts_at timestamp_ntz, ends_at timestamp_ntz, fault_kind string"
    ),
    "inferences": "seq bigint, device_id string, measurement double, forecast double, raw_score double",
    "cell_traces": (
        "seq bigint, device_id string, measurement double, "
        "active_columns array<int>, active_cells array<int>, predicted_columns array<int>"
    ),
    "pooler_columns": "column_index bigint, permanences array<int>",
    "encoder_ranges": "parameter_code string, range_min double, range_max double",
    "group_offsets": "consumer_group string, topic string, partition_no bigint, next_offset bigint",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, value double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
