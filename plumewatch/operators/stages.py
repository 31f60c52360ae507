"""Model stages as standalone operators, for inspecting or reusing intermediate results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.functions.encoders import format_positions, bucket, get_season_centre
from plumewatch.model.config import ModelConfig
from plumewatch.model.learners import (
    CellTracer,
    ColumnTracer,
    ForecastLearner,
    matrix_to_list_array,
)
from plumewatch.model.pooler import NO_SYNAPSE, PoolerInitialState
from plumewatch.operators.fold import fold_series
from plumewatch.operators.ordered import WindowedRows
from plumewatch.operators.skew import SkewProfile
from plumewatch.session import broadcast_if_small

MAX_POOLER_COLUMNS = 65_536
INPUTS_PER_TASK = 4_000


def encode(
    series: DataFrame, config: ModelConfig = ModelConfig(), time_col: str = "event_time"
) -> DataFrame:
    """Add `season` and `bucket`, two integers that are shuffled in place of the full input vector."""
    season_sql = get_season_centre(time_col, config)
    bucket_sql = bucket("measurement", config)
    return series.selectExpr("*", f"{season_sql} AS season", f"{bucket_sql} AS bucket")


def run_frozen_spatial_pooler(
    encoded: DataFrame, pooler_columns: DataFrame, config: ModelConfig = ModelConfig()
) -> DataFrame:
    """Add `active_columns` (as a string) and `min_overlap`, computed from the initial synapses.

    With learning disabled, the result depends only on season and bucket. All possible inputs are
    precomputed into a lookup table, which is broadcast when small enough to avoid a shuffle.
    """
    column_indices, permanences = _load_initial_synapses(pooler_columns, config)

    def pool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = PoolerInitialState(config, permanences)
        for batch in batches:
            inputs = zip(
                batch["season"].to_numpy(),
                batch["bucket"].to_numpy() + config.season_ring,
            )
            ranks = np.array(
                [
                    state.best(state.rank[season], state.rank[bucket_index]).copy()
                    for season, bucket_index in inputs
                ]
            )
            active_columns = matrix_to_list_array(
                column_indices[np.sort(ranks % state.stride)]
            )
            min_overlap = pa.array(-(ranks.max(axis=1) // state.stride))
            yield batch.append_column("active_columns", active_columns).append_column(
                "min_overlap", min_overlap
            )

    n_inputs = config.season_ring * config.n_buckets
    lookup = (
        encoded.sparkSession.range(
            n_inputs, numPartitions=n_inputs // INPUTS_PER_TASK + 1
        )
        .selectExpr(
            f"int(id div {config.n_buckets}) AS season",
            f"int(id % {config.n_buckets}) AS bucket",
        )
        .mapInArrow(
            pool_batches,
            "season int, bucket int, active_columns array<bigint>, min_overlap int",
        )
        .withColumn("active_columns", F.expr(format_positions("active_columns")))
    )
    return encoded.join(
        broadcast_if_small(lookup, n_inputs), ["season", "bucket"], "left"
    )


def run_spatial_pooler(
    encoded: DataFrame,
    pooler_columns: DataFrame,
    config: ModelConfig = ModelConfig(),
    profile: SkewProfile | None = None,
) -> DataFrame:
    """Add `active_columns` and `total_overlap`, training a separate copy of the synapses for each device."""
    column_indices, permanences = _load_initial_synapses(pooler_columns, config)
    return fold_series(
        encoded,
        ["device_id"],
        ["seq"],
        ColumnTracer(config, permanences, column_indices),
        census=profile,
    ).rows


def run_temporal_memory(
    encoded: DataFrame,
    pooler_columns: DataFrame,
    config: ModelConfig = ModelConfig(),
    profile: SkewProfile | None = None,
) -> DataFrame:
    """Add `active_columns`, `active_cells` and the `predicted_columns` of each device's temporal memory."""
    column_indices, permanences = _load_initial_synapses(pooler_columns, config)
    tracer = CellTracer(
        replace(config, n_columns=len(column_indices)), permanences, column_indices
    )
    return fold_series(encoded, ["device_id"], ["seq"], tracer, census=profile).rows


def compute_raw_anomaly_scores(traces: DataFrame) -> DataFrame:
    """Compute the fraction of each row's `active_columns` that the device's previous row did not predict."""
    ordered = WindowedRows(traces, before=1)
    active = _as_set(F.col("active_columns"))
    predicted = F.ifnull(F.lag("predicted_columns").over(ordered.window), F.array())
    counts = {
        "n_active": F.size(active),
        "n_unpredicted": F.size(F.array_except(active, predicted)),
    }
    raw_score = F.ifnull(F.try_divide("n_unpredicted", "n_active"), F.lit(0.0))
    return ordered.own(ordered.rows.withColumns(counts)).select(
        "seq", "device_id", *counts, raw_score.alias("raw_score")
    )


def forecast(traces: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Forecast the next measurement from `active_cells`, learning the mapping separately for each device."""
    features = traces.select(
        "seq",
        "device_id",
        "measurement",
        F.expr(bucket("measurement", config)).alias("bucket"),
        F.sort_array(_as_set(F.col("active_cells"))).alias("active_cells"),
    )
    return fold_series(
        features, ["device_id"], ["seq"], ForecastLearner(config)
    ).rows.drop("active_cells")


def _as_set(array_col: Column) -> Column:
    return F.ifnull(F.array_except(array_col, F.array(F.lit(None))), F.array())


def _load_initial_synapses(
    pooler_columns: DataFrame, config: ModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted column indices and the permanence matrix (columns x input bits).

    Both are sent to every task, so the number of columns is limited.
    """
    width = config.n_inputs
    padded = F.slice(
        F.concat("permanences", F.array_repeat(F.lit(NO_SYNAPSE), width)), 1, width
    )
    table = (
        pooler_columns.select("column_index", padded.alias("permanences"))
        .limit(MAX_POOLER_COLUMNS + 1)
        .toArrow()
    )
    if not 0 < table.num_rows <= MAX_POOLER_COLUMNS:
        raise ValueError(f"a pooler needs between 1 and {MAX_POOLER_COLUMNS} columns")
    table = table.sort_by("column_index")
    permanences = (
        table["permanences"].combine_chunks().flatten().fill_null(NO_SYNAPSE).to_numpy()
    )
    return table["column_index"].to_numpy(), permanences.reshape(-1, width)
