"""Helpers for working with the caller's Spark session, which the library never creates or permanently modifies."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_BROADCAST_ROWS = 200_000
_DEFAULTS_LOCK = threading.Lock()


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy shuffle, where size-based coalescing would leave too few tasks."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `n_rows` is small enough; otherwise leave it to a shuffle join."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys the user has not set, just long enough for Spark to copy them."""
    with _DEFAULTS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame across actions until the context exits. Lineage is kept, so lost blocks are recomputed."""
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
