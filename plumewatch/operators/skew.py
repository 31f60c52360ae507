"""Handle data skew by detecting and splitting hot keys that are too large for one task.

A skew profile only affects the query plan. Results do not depend on the hot keys or slice boundaries it picks.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.session import SHUFFLE_PARTITIONS_SETTING, broadcast_if_small
from plumewatch.sources.storage import materialize

SLICE_COLUMN = "_slice"
OVERLAP_COLUMN = "_lent"
MIN_HOT_ROWS_SETTING = "spark.plumewatch.minHotKeyRows"
MIN_HOT_ROWS = 50_000
MIN_TASK_ROWS = 40_000
MAX_TASK_ROWS = 20_000_000
PROFILE_SAMPLES_PER_HOT_KEY = 1_000
BOUNDARY_SAMPLES_PER_SLICE = 64
SAMPLES_PER_OVERLAP_ROW = 16
PIECES_PER_TASK = 4
MAX_LISTED_KEYS = 256
SEED = 42


class Slices(NamedTuple):
    """Rows with a `_slice` index, plus the maximum number of slices per key and the total across hot keys.

    `_slice` increases with the sort order within a hot key and is 0 for other keys. If slices overlap, `_lent` is
    1 for a copy in the next slice, -1 for a copy in the previous slice, and 0 for the original row.
    """

    rows: DataFrame
    most_per_key: int
    in_all: int


@dataclass(frozen=True)
class SkewProfile:
    """Estimated row counts of the largest keys, indexed by key hash, largest first.

    A key is hot if it has more than `task_rows` rows, the target size of one task. As a result, there
    are fewer hot keys than tasks, and only a few slices per task.
    """

    keys: tuple[str, ...]
    n_tasks: int
    task_rows: int
    largest: dict[int, int]

    @classmethod
    def take(cls, df: DataFrame, keys: Sequence[str]) -> SkewProfile:
        """Estimate key sizes from a sample. Any table with a similar key distribution works, e.g. the unparsed input."""
        spark = df.sparkSession
        min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
        n_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
        fraction = min(1.0, PROFILE_SAMPLES_PER_HOT_KEY / min_rows)
        key_counts = (
            df.sample(fraction, SEED)
            .select(F.xxhash64(*keys).alias("key_hash"))
            .rollup("key_hash")
            .count()
        )
        top_keys = (
            key_counts.orderBy(F.desc("count"), "key_hash")
            .limit(max(n_partitions, MAX_LISTED_KEYS) + 1)
            .collect()
        )
        key_sizes = {key_hash: round(count / fraction) for key_hash, count in top_keys}
        total_rows = key_sizes.pop(None, 0)
        n_tasks = min(
            n_partitions,
            max(spark.sparkContext.defaultParallelism, total_rows // min_rows),
        )
        # Hot keys occupy some cores for the whole stage. Small tasks for other keys avoid idle cores in the last wave.
        n_tasks = max(
            n_tasks, min(n_partitions * PIECES_PER_TASK, total_rows // MIN_TASK_ROWS)
        )
        return cls(
            tuple(keys),
            n_tasks,
            max(min_rows, min(total_rows // n_partitions, MAX_TASK_ROWS)),
            key_sizes,
        )

    @property
    def hot(self) -> list[int]:
        return [
            key_hash
            for key_hash, n_rows in self.largest.items()
            if n_rows > self.task_rows
        ]

    @property
    def piece_rows(self) -> int:
        """Target row count for hash-partitioned chunks, allowing for several to land in the same task."""
        return -(-self.task_rows // PIECES_PER_TASK)

    @property
    def key_hash(self) -> Column:
        return F.xxhash64(*self.keys)

    @property
    def is_hot(self) -> Column:
        return self.key_hash.isin(self.hot)

    def settle(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive input only if there are hot keys, since splitting them scans it several times."""
        return materialize(df) if self.hot else df

    def cut(
        self,
        df: DataFrame,
        order: Sequence[str],
        slice_rows: int,
        before: int = 0,
        after: int = 0,
    ) -> Slices:
        """Split each hot key into ordered slices of about `slice_rows` rows, by binary search over sampled boundaries.

        Each slice also gets copies of at least `before` preceding and `after` following rows. The overlap is
        measured in sampled rows, which are a subset of the input, so it spans at least that many input rows.
        """
        sort_key = f"struct({', '.join(order)})"
        overlap = max(before, after)
        stride = max(
            min(
                max(BOUNDARY_SAMPLES_PER_SLICE, overlap * SAMPLES_PER_OVERLAP_ROW),
                slice_rows,
            ),
            overlap,
        )
        sample = df.sample(min(1.0, stride / slice_rows), SEED).filter(self.is_hot)
        over = "OVER (PARTITION BY _cut_key ORDER BY place)"
        lag_sql = f"lag(place, {max(before - 1, 0)}) {over} AS back"
        lead_sql = f"lead(place, {after}) {over} AS ahead"
        boundaries = materialize(
            sample.select(
                self.key_hash.alias("_cut_key"), F.expr(sort_key).alias("place")
            )
            .selectExpr(
                "_cut_key",
                f"row_number() {over} AS nth",
                f"struct(place, {lag_sql}, {lead_sql}) AS cut",
            )
            .filter(f"nth % {stride} = 0")
            .groupBy("_cut_key")
            .agg(F.sort_array(F.collect_set("cut")).alias("_cuts"))
        )
        max_boundaries, n_boundaries = boundaries.selectExpr(
            "ifnull(max(size(_cuts)), 0)", "ifnull(sum(size(_cuts)), 0)"
        ).first()

        sliced = df.join(
            broadcast_if_small(boundaries, n_boundaries),
            self.key_hash == F.col("_cut_key"),
            "left",
        )
        sliced = sliced.withColumn(SLICE_COLUMN, F.lit(0))
        for power in reversed(range(max_boundaries.bit_length())):
            probe = f"{SLICE_COLUMN} + {1 << power}"
            sliced = sliced.withColumn(
                SLICE_COLUMN,
                F.expr(
                    f"if(get(_cuts, {probe} - 1).place < {sort_key}, {probe}, {SLICE_COLUMN})"
                ),
            )
        if overlap:
            copy_to_prev = f"{after} > 0 AND {SLICE_COLUMN} > 0 AND ({sort_key} > get(_cuts, {SLICE_COLUMN} - 1).ahead) IS NOT TRUE"
            copy_to_next = (
                f"{before} > 0 AND {sort_key} >= get(_cuts, {SLICE_COLUMN}).back"
            )
            copies = sliced.selectExpr(
                "*",
                f"explode(sequence(if({copy_to_prev}, -1, 0), if({copy_to_next}, 1, 0))) AS {OVERLAP_COLUMN}",
            )
            sliced = copies.withColumn(
                SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} + {OVERLAP_COLUMN}")
            )
        return Slices(
            sliced.drop("_cut_key", "_cuts"),
            max_boundaries + 1,
            n_boundaries + len(self.hot),
        )

    def balance(self, df: DataFrame, hash_cols: Sequence[str] = ()) -> DataFrame:
        """Repartition by key to balance work with a high per-row cost.

        Each hot key gets a dedicated task, and every other key in `largest` goes to the least loaded shared task.
        The remaining keys are hash-partitioned on `hash_cols`, a subset of the key columns, or on the full key by default.
        """
        task_by_key = {key_hash: task for task, key_hash in enumerate(self.hot)}
        n_hot = len(task_by_key)
        n_shared = max(self.n_tasks - n_hot, self.n_tasks // 2, 1)
        loads = [(0, task) for task in range(n_hot, n_hot + n_shared)]
        for key_hash, n_rows in self.largest.items():
            if key_hash not in task_by_key:
                load, task_by_key[key_hash] = loads[0]
                heapq.heapreplace(loads, (load + n_rows, task_by_key[key_hash]))
        entries = ", ".join(
            f"{key_hash}L, {task}" for key_hash, task in task_by_key.items()
        )
        assigned_task = F.try_element_at(
            F.expr(f"cast(map({entries}) AS map<bigint, int>)"), self.key_hash
        )
        hashed_task = F.pmod(F.hash(*hash_cols or self.keys), F.lit(n_shared)) + n_hot
        return df.repartitionById(
            n_hot + n_shared, F.coalesce(assigned_task, hashed_task)
        )

    def join(self, df: DataFrame, lookup: DataFrame, salt_by: str) -> DataFrame:
        """Left join to `lookup`, which has one row per key, salting hot keys by a hash of the `salt_by` column."""
        if not self.hot:
            return df.join(lookup, list(self.keys), "left")
        n_salts = max(self.largest.values()) // self.piece_rows + 1
        salt = F.when(self.is_hot, F.pmod(F.hash(salt_by), F.lit(n_salts))).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(self.is_hot, n_salts - 1).otherwise(0))
        )
        salted = df.withColumn("_salt", salt)
        return salted.join(
            lookup.withColumn("_salt", all_salts), [*self.keys, "_salt"], "left"
        ).drop("_salt")
