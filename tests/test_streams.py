import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plumewatch.schema import MESSAGE_SCHEMA
from plumewatch.sources.replay import Replay
from plumewatch.sources.topics import FolderTopics
from plumewatch.streaming.archive import Archiver
from plumewatch.streaming.job import StreamingJob
from plumewatch.streaming.rehearsal import drain, run_replay_with_restart, running
from plumewatch.streaming.resizer import TopicResizer
from tests.samples import DEVICE, make_df, messages, payload, make_reading
from tests.support import append_messages, delete_last_commit, sorted_rows

# Synthetic payload that is deliberately invalid JSON.
MALFORMED_PAYLOAD = b"\xfe{"


def write_files(settings, files):
    Path(settings.inbox).mkdir(exist_ok=True)
    for name, lines in files.items():
        Path(settings.inbox, name).write_text("".join(f"{line}\n" for line in lines))


def run_with_crash(topics, first_df, second_df, *jobs):
    """Process the first batch, delete its commit to simulate a crash, then reprocess it along with the second."""
    append_messages(topics, first_df)
    drain(*jobs)
    for job in jobs:
        delete_last_commit(job)
    append_messages(topics, second_df)
    drain(*jobs)


def count_messages_read(job):
    """Run the job on the pending input and return the total number of rows scanned from the topic."""
    with running(job) as (query,):
        job.wait_for(query)
        return sum(progress.numInputRows for progress in query.recentProgress)


def test_resizer_uses_per_topic_partition_counts(spark, settings):
    resizer = TopicResizer(
        spark, replace(settings, topic_partitions={"air_raw_mobile_v2": 1})
    )
    first_df = messages(
        spark, [make_reading(0, poc="2"), MALFORMED_PAYLOAD], 5, partition_no=7
    )
    mobile_df = messages(spark, [make_reading(poc="2")], 9, "air_raw_mobile")
    second_df = messages(spark, [make_reading(1, "?", poc="2")], 9).union(mobile_df)
    run_with_crash(settings.raw(spark), first_df, second_df, resizer)
    assert sorted_rows(resizer.resized.read().drop("msg_key")) == [
        ("air_raw_mobile_v2", 0, 0, payload(make_reading(poc="2"))),
        ("air_raw_v2", 1, 0, payload(make_reading(0, poc="2"))),
        ("air_raw_v2", 1, 1, payload(make_reading(1, "?", poc="2"))),
    ]
    assert resizer.dead_letters.read().select("msg_value").collect() == [
        (MALFORMED_PAYLOAD,)
    ]


def test_resizer_reads_and_routes_each_message_once(
    spark, settings, monkeypatch, capsys
):
    original_send = FolderTopics.send
    monkeypatch.setattr(
        FolderTopics,
        "send",
        lambda topics, df, *args: df.explain() or original_send(topics, df, *args),
    )
    append_messages(
        settings.raw(spark), messages(spark, [make_reading(), MALFORMED_PAYLOAD])
    )
    resizer = TopicResizer(spark, settings)
    assert count_messages_read(resizer) == 2
    plan = capsys.readouterr().out
    assert "InMemoryTableScan" in plan and "aggregate(split(device_id" not in plan
    delete_last_commit(resizer)
    assert count_messages_read(resizer) == 0
    assert Path(resizer.checkpoint, "commits", "0").exists()
    assert resizer.resized.read().count() == resizer.dead_letters.read().count() == 1


def test_resizer_keeps_duplicates_and_dead_letters_malformed_messages(spark, settings):
    # Synthetic messages, including deliberately empty and malformed values.
    valid = payload(make_reading())
    other_valid = payload(make_reading(1))
    bad_score = payload(make_reading(anomaly="high"))
    valid_rows = [
        (3, 0, None, valid),
        (3, 0, None, valid),
        (1, 0, b"wrong", other_valid),
        (0, 1, b"", b"{}"),
    ]
    malformed_rows = [
        (0, 2, None, None),
        (0, 3, b"key", b""),
        (5, 4, b"key", bad_score),
    ]
    resizer = TopicResizer(spark, replace(settings, raw_partitions=1))
    for rows in (valid_rows, [], malformed_rows):
        append_messages(
            settings.raw(spark),
            make_df(spark, [("air_raw", *row) for row in rows], MESSAGE_SCHEMA),
        )
    drain(resizer)
    expected = [
        *((DEVICE.encode(), value) for value in (other_valid, valid, valid)),
        (b"null-null-null-null-null", b"{}"),
    ]
    assert sorted_rows(resizer.resized.read()) == [
        ("air_raw_v2", 0, offset, *row) for offset, row in enumerate(expected)
    ]
    errors = [("bad_json", None), ("bad_json", None), ("bad_score", DEVICE)]
    assert sorted_rows(resizer.dead_letters.read()) == [
        ("air_raw", *row, *error) for row, error in zip(malformed_rows, errors)
    ]


def test_archiver_fails_on_bad_message_when_configured(spark, settings):
    append_messages(
        settings.enriched(spark),
        messages(spark, [make_reading(), MALFORMED_PAYLOAD], topic="air_enriched"),
    )
    with pytest.raises(
        StreamingQueryException, match="bad_json in air_enriched, partition 0, offset 1"
    ):
        drain(Archiver(spark, replace(settings, fail_on_bad_message=True)))


def test_replay_processes_remaining_input_after_restart(spark, settings):
    numbers_df = spark.range(500).repartition(3)
    replay = Replay.of_rows(
        numbers_df, 500, ["id"], settings.topic_folder("numbers"), rows_per_batch=100
    )
    runs = []

    class Recorder(StreamingJob):
        name = "recorder"

        def start(self):
            runs.append([])
            stream_df = (
                spark.readStream.schema("id bigint")
                .option("maxFilesPerTrigger", 1)
                .parquet(replay.folder)
            )
            return self.for_each_batch(
                stream_df,
                lambda batch_df, _: runs[-1].append(
                    sorted(row.id for row in batch_df.collect())
                ),
            )

    run_replay_with_restart(replay, Recorder(spark, settings))
    assert [len(batches) for batches in runs] == [1, 4]
    assert [
        number for batches in runs for batch in batches for number in batch
    ] == list(range(500))
