"""Run an online learner over each key's rows in order.

Spark shuffles and sorts the rows, and each task processes them in bounded buffers. Learning is
sequential within a key, so a hot key gets a dedicated task that starts first and runs in parallel with the others.

A key too large for one task is processed as one slice per job, with the model checkpointed to shared storage between
jobs. Losing an executor then recomputes one slice rather than the key's whole history. The other keys are shuffled
once, in the pass that also runs the final slices. They wait for all earlier slices, which is why slices are large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumewatch.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    SEED,
    SLICE_COLUMN,
    SkewProfile,
)
from plumewatch.sources.storage import materialize, create_scratch_folder

MODEL_COLUMN = "model"
KEEP_MODEL_COLUMN = "_keep_model"
IS_MODEL_COLUMN = "_is_model"
# A larger buffer holds more series, so the series batched together are closer in length.
BUFFER_ROWS = 400_000
BUFFER_BYTES = 64 << 20
SERIES_PER_BATCH = 32
VARIANTS_PER_BATCH = 2
CHUNK_ROWS = 2048
MIN_ROWS_PER_JOB = 10_000_000


class Learner(Protocol):
    """Model interface required by `fold_series`. `output` is the DDL schema of the columns it adds."""

    output: str

    def start(self, saved_model: bytes | None) -> Any:
        """Restore the state from a saved model, or initialize a new one."""

    def feed(self, states: list, batches: list[pa.RecordBatch]) -> list[Sequence]:
        """Update each state with its next batch and return the output columns for each batch."""

    def save(self, state: Any) -> dict:
        """Return the serialized `model` and any output columns describing it. Required to resume and checkpoint."""


class FoldResult(NamedTuple):
    """The input rows with the learner's output columns and, if requested, one serialized model per key."""

    rows: DataFrame
    models: DataFrame | None


def fold_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    learner: Learner,
    saved_models: DataFrame | None = None,
    keep_models: bool = False,
    census: SkewProfile | None = None,
    n_variants: int = 1,
) -> FoldResult:
    """Run one model per key over its ordered rows, resuming from the key's `model` in `saved_models` if present.

    If the last key column identifies `n_variants` variants of a series, variants of a short series are batched together.
    """
    census = census or SkewProfile.take(df, keys)
    schema = StructType(
        [
            *df.schema.toNullable(),
            *StructType.fromDDL(f"{learner.output}, {MODEL_COLUMN} binary"),
        ]
    )
    if len(set(schema.names)) < len(schema):
        raise ValueError(
            f"the input may not have columns named like the output: {learner.output}, {MODEL_COLUMN}"
        )
    processor = _PartitionProcessor(
        learner,
        list(keys),
        to_arrow_schema(schema),
        SERIES_PER_BATCH * min(n_variants, VARIANTS_PER_BATCH),
    )
    hash_keys = keys[:-1] if n_variants > 1 else ()

    def run_learner(input_df: DataFrame, keep_model: bool) -> DataFrame:
        sorted_df = census.balance(input_df, hash_keys).sortWithinPartitions(
            *keys, F.isnull(MODEL_COLUMN), *order
        )
        return sorted_df.withColumn(KEEP_MODEL_COLUMN, F.lit(keep_model)).mapInArrow(
            processor.run, schema
        )

    df = df.withColumn(MODEL_COLUMN, F.lit(None).cast("binary"))
    if saved_models is not None:
        df = df.unionByName(
            saved_models.select(*keys, MODEL_COLUMN), allowMissingColumns=True
        )
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_ROWS_PER_JOB))
    )
    slice_results, slice_profile = [], replace(
        census, task_rows=max(census.task_rows, min_slice_rows)
    )
    if slice_profile.hot:
        slice_results, final_slices = _fold_hot_key_slices(
            df.where(slice_profile.is_hot),
            order,
            slice_profile,
            partial(run_learner, keep_model=True),
        )
        df = df.where(~slice_profile.is_hot).unionByName(final_slices)
    result = run_learner(df, keep_models)
    models = None
    if keep_models:
        # Models can be much larger than the data rows. A separate flag column lets rows be read without loading them.
        stored = materialize(
            result.withColumn(IS_MODEL_COLUMN, F.isnotnull(MODEL_COLUMN))
        )
        result, models = (
            stored.where(F.col(IS_MODEL_COLUMN) == is_model).drop(IS_MODEL_COLUMN)
            for is_model in (False, True)
        )
    earlier_results = [
        slice_df.where(F.isnull(MODEL_COLUMN)) for slice_df in slice_results
    ]
    return FoldResult(
        reduce(DataFrame.union, earlier_results, result).drop(MODEL_COLUMN), models
    )


def _fold_hot_key_slices(
    hot_df: DataFrame,
    order: Sequence[str],
    census: SkewProfile,
    run_learner: Callable[[DataFrame], DataFrame],
) -> tuple[list[DataFrame], DataFrame]:
    """Process all but the final slices of the hot keys as sequential jobs.

    Returns their results, if any, and the final slices together with the models to resume from.
    """
    # Tied rows may be processed in any order, so a random tiebreaker lets even a run of duplicates be split.
    # A saved model has null ordering columns, so it sorts first.
    tie_broken = hot_df.withColumn("_tie", F.when(F.isnull(MODEL_COLUMN), F.rand(SEED)))
    sliced, n_slices, _ = census.cut(tie_broken, [*order, "_tie"], census.task_rows)
    if n_slices == 1:
        return [], hot_df
    staged = materialize(
        sliced.drop("_tie").hint("rebalance", SLICE_COLUMN), SLICE_COLUMN
    )
    slices = (
        staged.where(F.col(SLICE_COLUMN) == slice_id).drop(SLICE_COLUMN)
        for slice_id in range(n_slices)
    )

    spark, pending = hot_df.sparkSession, next(slices)
    folder = create_scratch_folder(spark, "relay")
    for index, next_slice in enumerate(slices):
        result = run_learner(pending)
        result.write.parquet(f"{folder}/{index}")
        checkpoints = (
            spark.read.schema(result.schema)
            .parquet(f"{folder}/{index}")
            .where(F.isnotnull(MODEL_COLUMN))
        )
        pending = next_slice.unionByName(checkpoints.select(*hot_df.columns))
    return [
        spark.read.schema(result.schema).parquet(folder, recursiveFileLookup=True)
    ], pending


@dataclass
class _SeriesState:
    key: dict
    state: Any
    rows: pa.RecordBatch
    is_kept: bool


@dataclass
class _PartitionProcessor:
    """Runs the learner over one partition sorted by key. A key's saved model, if any, must be its first row."""

    learner: Learner
    keys: list[str]
    schema: pa.Schema
    series_at_once: int

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = None
        for buffer in buffers(batches):
            resumed = unfinished
            if resumed and resumed.key != self._key_at(buffer, 0):
                yield from self._finish(resumed)
                resumed = None
            sorted_spans = sorted(
                self._spans(buffer), key=lambda span: span[0] - span[1]
            )
            for batch_start in range(0, len(sorted_spans), self.series_at_once):
                spans = sorted_spans[batch_start : batch_start + self.series_at_once]
                series_batch = [
                    self._open(buffer, start, end, resumed if start == 0 else None)
                    for start, end in spans
                ]
                for offset in range(
                    0, max(series.rows.num_rows for series in series_batch), CHUNK_ROWS
                ):
                    chunks = (
                        replace(series, rows=series.rows[offset : offset + CHUNK_ROWS])
                        for series in series_batch
                    )
                    yield from self._feed(
                        [chunk for chunk in chunks if chunk.rows.num_rows]
                    )
                for series, (_, end) in zip(series_batch, spans):
                    if end == buffer.num_rows:
                        unfinished = series
                    else:
                        yield from self._finish(series)
        if unfinished:
            yield from self._finish(unfinished)

    def _key_at(self, buffer: pa.RecordBatch, row_index: int) -> dict:
        return {name: buffer[name][row_index].as_py() for name in self.keys}

    def _spans(self, buffer: pa.RecordBatch) -> Iterable[tuple[int, int]]:
        codes = [
            buffer[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
            for name in self.keys
        ]
        return pairwise(
            [
                0,
                *(np.flatnonzero(np.diff(codes).any(axis=0)) + 1).tolist(),
                buffer.num_rows,
            ]
        )

    def _open(
        self, buffer: pa.RecordBatch, start: int, end: int, resumed: _SeriesState | None
    ) -> _SeriesState:
        saved_model = buffer[MODEL_COLUMN][start].as_py()
        state = resumed.state if resumed else self.learner.start(saved_model)
        rows = buffer[start if saved_model is None else start + 1 : end].drop_columns(
            [MODEL_COLUMN, KEEP_MODEL_COLUMN]
        )
        return _SeriesState(
            self._key_at(buffer, start),
            state,
            rows,
            buffer[KEEP_MODEL_COLUMN][start].as_py(),
        )

    def _feed(self, series_batch: list[_SeriesState]) -> Iterator[pa.RecordBatch]:
        if not series_batch:
            return
        outputs = self.learner.feed(
            [series.state for series in series_batch],
            [series.rows for series in series_batch],
        )
        output_batches = [
            pa.record_batch(
                [
                    *series.rows.columns,
                    *columns,
                    pa.nulls(series.rows.num_rows, pa.binary()),
                ],
                self.schema,
            )
            for series, columns in zip(series_batch, outputs)
        ]
        yield from pa.Table.from_batches(output_batches).combine_chunks().to_batches()

    def _finish(self, series: _SeriesState) -> Iterator[pa.RecordBatch]:
        if series.is_kept:
            yield pa.RecordBatch.from_pylist(
                [series.key | self.learner.save(series.state)], self.schema
            )


def buffers(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BUFFER_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate Arrow batches until a row or byte limit is reached, so several series can be processed at once."""
    pending: list[pa.RecordBatch] = []
    n_rows = n_bytes = 0
    for batch in batches:
        pending.append(batch)
        n_rows = n_rows + batch.num_rows
        n_bytes = n_bytes + batch.get_total_buffer_size()
        if n_rows >= BUFFER_ROWS or n_bytes >= max_bytes:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending, n_rows, n_bytes = [], 0, 0
    if n_rows:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
