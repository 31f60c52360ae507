import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plumewatch.operators.ordered import WindowedRows
from plumewatch.operators.skew import SkewProfile
from tests.samples import make_df

KEYS = (
    ["hot"] * 2000 + [None] * 900 + [f"cold-{n % 40}" for n in range(1099)] + ["single"]
)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    seqs = rng.sample(range(-(10**12), 10**12), len(KEYS))
    rows = [
        (key, seq, rng.randrange(10**6) if rng.random() < 0.01 else None)
        for key, seq in zip(KEYS, seqs)
    ]
    return rows, make_df(spark, rows, "device_id string, seq bigint, rare int")


@pytest.mark.parametrize(("before", "after"), [(0, 0), (3, 2), (700, 0)])
def test_window_functions_cover_all_rows_per_key(skewed, either_plan, before, after):
    rows, df = skewed
    windowed = WindowedRows(df, before=before, after=after)
    columns = {
        "position": windowed.position,
        "length": windowed.length,
        "behind": F.lag("seq", before).over(windowed.window),
        "ahead": F.lead("seq", after).over(windowed.window),
    }
    result_df = windowed.with_running_max(
        windowed.own(windowed.rows.withColumns(columns)), "peak", F.col("rare")
    )

    expected = []
    for key in set(KEYS):
        key_rows, running_max = sorted(row[1:] for row in rows if row[0] == key), None
        seq_by_index = {i: seq for i, (seq, _) in enumerate(key_rows)}
        for i, (seq, sparse_value) in enumerate(key_rows):
            running_max = max(
                (value for value in (running_max, sparse_value) if value is not None),
                default=None,
            )
            expected.append(
                (
                    seq,
                    i,
                    len(key_rows),
                    seq_by_index.get(i - before),
                    seq_by_index.get(i + after),
                    running_max,
                )
            )
    assert sorted(result_df.select("seq", *columns, "peak").collect()) == sorted(
        expected
    )


def test_splitting_hot_keys_limits_window_partition_size(skewed, split_hot_keys):
    windowed = WindowedRows(skewed[1])
    assert len(windowed.census.hot) == 2
    assert (
        windowed.rows.groupBy(*windowed.group).count().agg(F.max("count")).first()[0]
        < 1.5 * len(KEYS) / 8
    )


def test_salted_join_on_hot_key_preserves_all_rows(spark, skewed, split_hot_keys):
    lookup_df = make_df(
        spark, [("hot", 1), ("single", 2), ("absent", 3)], "device_id string, label int"
    )
    joined_df = SkewProfile.take(skewed[1], ["device_id"]).join(
        skewed[1], lookup_df, "seq"
    )
    assert Counter(row.label for row in joined_df.collect()) == {
        1: 2000,
        2: 1,
        None: 1999,
    }


def test_balance_partitions_evenly_without_splitting_keys(spark, split_hot_keys):
    df = spark.range(1, 61).selectExpr("id AS key", "explode(sequence(1, id)) AS n")
    assignments = (
        SkewProfile.take(df, ["key"])
        .balance(df)
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert len(set(assignments)) == 60
    partition_sizes = Counter(partition_id for _, partition_id in assignments).values()
    assert max(partition_sizes) < 1.1 * min(partition_sizes)


def test_empty_table_has_no_hot_keys(skewed, split_hot_keys):
    empty_df = skewed[1].limit(0)
    profile = SkewProfile.take(empty_df, ["device_id"])
    assert not profile.hot and profile.balance(empty_df).count() == 0


def test_balance_isolates_hot_key_and_keeps_other_partitions_small(spark):
    df = spark.range(1_500_000).selectExpr("if(id % 5 = 0, -1, id % 4999) AS key")
    balanced_df = SkewProfile.take(df, ["key"]).balance(df)
    hot_partition, *other_partitions = sorted(
        balanced_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        hot_partition["count"] == 300_000
        and max(row["count"] for row in other_partitions) < 60_000
    )
