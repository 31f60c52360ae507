import pytest
from pyspark.sql import functions as F

from plumewatch import session
from plumewatch.schema import MESSAGE_SCHEMA
from plumewatch.settings import Settings
from plumewatch.sources.storage import HadoopFileSystem
from plumewatch.sources.topics import (
    FolderTopics,
    from_kafka_columns,
    offsets_to_json,
    split_into_ordered_slices,
    to_kafka_columns,
    parse_topic_names,
)
from tests.samples import make_df
from tests.support import session_settings, sorted_rows

NO_COALESCE_OR_BROADCAST_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def make_numbered_rows(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id", "if(id % 4 = 0, 1L, 0L) AS partition_no", "binary('k') AS msg_key"
    )


def test_offsets_are_contiguous_across_tasks_and_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", -1)
    topics = FolderTopics(
        spark, str(tmp_path), ("t",), files_per_batch=2, messages_per_batch=40
    )
    with session_settings(spark, NO_COALESCE_OR_BROADCAST_CONFIG):
        for batch_name, start, end in [
            ("a", 0, 300),
            ("empty", 0, 0),
            ("b", 300, 400),
            ("a", 0, 300),
        ]:
            topics.send(
                make_numbered_rows(spark, start, end),
                F.expr("binary(string(id))"),
                ["id"],
                batch_name,
            )
    ids_by_partition = [[n for n in range(400) if n % 4], list(range(0, 400, 4))]
    expected = [
        (partition, offset, str(n).encode())
        for partition, ids in enumerate(ids_by_partition)
        for offset, n in enumerate(ids)
    ]
    assert (
        sorted_rows(topics.read().select("partition_no", "msg_offset", "msg_value"))
        == expected
    )
    assert topics.end_offsets() == {("t", 0): 300, ("t", 1): 100}

    rows_by_mtime = (
        topics.read()
        .orderBy("_metadata.file_modification_time", "_metadata.row_index")
        .collect()
    )
    assert [int(row.msg_value) for row in rows_by_mtime] == list(range(400))
    assert (
        topics.read()
        .groupBy("_metadata.file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 20
    )
    assert FolderTopics(spark, str(tmp_path), ("other",)).read().count() == 0


def collect_batches(stream_df, checkpoint_dir):
    """Run the stream to completion and return the query and each micro-batch's (partition, offset) pairs."""
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(
            sorted(row[1:3] for row in batch_df.collect())
        )
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(checkpoint_dir)
    )
    query.awaitTermination()
    return query, batches


def test_rate_limited_batch_reads_from_all_partitions(spark, tmp_path):
    topics = FolderTopics(
        spark, str(tmp_path / "log"), ("t",), files_per_batch=1, messages_per_batch=50
    )
    df = make_numbered_rows(spark, 0, 200).withColumn("partition_no", F.col("id") % 10)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        topics.send(df, F.lit(b""), ["id"], "all")
    _, batches = collect_batches(topics.stream(), tmp_path / "checkpoint")
    assert batches == [
        [(partition, start + i) for partition in range(10) for i in range(5)]
        for start in range(0, 20, 5)
    ]


def test_start_offsets_are_pushed_down_to_scan(spark, tmp_path, capsys):
    topics = FolderTopics(spark, str(tmp_path / "log"), ("t",))
    topics.send(
        make_numbered_rows(spark, 0, 10).withColumn("partition_no", F.col("id") % 5),
        F.lit(b""),
        ["id"],
        "all",
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 5000}):
        query, batches = collect_batches(
            topics.stream({("t", 1): 1, ("t", 3): 77}), tmp_path / "checkpoint"
        )
        query.explain()
    assert batches == [[(0, 0), (0, 1), (1, 1), (2, 0), (2, 1), (4, 0), (4, 1)]]
    assert (
        "GreaterThanOrEqual(msg_offset,77)"
        in capsys.readouterr().out.partition("PushedFilters")[2]
    )


def test_send_fails_if_file_system_ignores_modification_times(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(HadoopFileSystem, "_set_time", lambda *_: None)
    topics = FolderTopics(spark, str(tmp_path), ("t",))
    with pytest.raises(OSError, match="file times"):
        topics.send(make_numbered_rows(spark, 0, 3), F.lit(b""), ["id"], "all")
    assert topics.read().isEmpty()


def test_hot_key_is_split_into_ordered_slices(spark, split_hot_keys):
    slices = [
        sorted(row.id for row in slice_df.collect())
        for slice_df in split_into_ordered_slices(
            make_numbered_rows(spark, 0, 400), ["id"]
        )
    ]
    assert [row_id for ids in slices for row_id in ids] == list(range(400)) and max(
        map(len, slices)
    ) <= 100


def test_kafka_topics_support_different_partition_counts(spark):
    partition_config = {"raw_partitions": 2, "topic_partitions": {"b": 1}}
    settings = Settings(
        "unused", raw_topics="a,b", bootstrap_servers="broker:9092", **partition_config
    )
    assert list(settings.raw(spark).end_offsets()) == [("a", 0), ("a", 1), ("b", 0)]
    assert list(settings.cleaned(spark).end_offsets()) == [
        ("a_cleaned", 0),
        ("a_cleaned", 1),
        ("b_cleaned", 0),
    ]


def test_parse_topic_names_deduplicates_and_rejects_empty_list():
    assert parse_topic_names("a, b,a,") == ("a", "b")
    with pytest.raises(ValueError):
        parse_topic_names(" , ")


def test_kafka_options_match_settings(spark):
    settings = Settings(
        "unused",
        raw_topics="a,b",
        bootstrap_servers="broker:9092",
        kafka={"linger.ms": 1},
        messages_per_batch=9,
    )
    assert settings.starts_at_latest
    client_options = {"kafka.bootstrap.servers": "broker:9092", "kafka.linger.ms": "1"}
    assert settings.raw(spark).source_options("latest") == client_options | {
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }
    assert settings.enriched(spark).sink_options() == client_options | {
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    assert offsets_to_json({("a", 1): 5, ("a", 0): 7}) == '{"a": {"0": 7, "1": 5}}'


def test_converts_to_and_from_kafka_columns(spark):
    source_df = make_df(
        spark,
        [(b"k", b"v", "t", 3, 8)],
        "key binary, value binary, topic string, partition int, offset bigint",
    )
    assert (
        from_kafka_columns(source_df).dtypes
        == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    )
    assert from_kafka_columns(source_df).first() == ("t", 3, 8, b"k", b"v")
    messages_df = make_numbered_rows(spark, 0, 50).withColumn("topic", F.lit("t"))
    sink_df = to_kafka_columns(messages_df, F.expr("binary(string(id))"), ["id"])
    assert sink_df.dtypes == [
        ("topic", "string"),
        ("partition", "int"),
        ("key", "binary"),
        ("value", "binary"),
    ]
    assert [int(row.value) for row in sink_df.collect()] == list(range(50))
