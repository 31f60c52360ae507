"""Learners that run the model's stages, individually or combined, on Arrow batches of encoded rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from plumewatch.model.alignment import RESULT_SCHEMA, LastResult, align
from plumewatch.model.config import ModelConfig
from plumewatch.model.forecaster import Forecaster
from plumewatch.model.memory import (
    MemoryActivity,
    TemporalMemory,
    update_memories,
    generate_seeded_draws,
)
from plumewatch.model.packing import pack, unpack
from plumewatch.model.pooler import SpatialPooler, PoolerInitialState


@dataclass
class SeriesModel:
    """The complete learned state of one series."""

    pooler: SpatialPooler
    memory: TemporalMemory
    forecaster: Forecaster
    last: LastResult


class Scorer:
    """Computes the record number and four output metrics from rows of `season`, `bucket` and `measurement`."""

    output = RESULT_SCHEMA

    def __init__(
        self, config: ModelConfig, permanences: np.ndarray | None = None
    ) -> None:
        self.config = config
        self.permanences = permanences

    @cached_property
    def _pooler_start(self) -> PoolerInitialState:
        return PoolerInitialState(self.config, self.permanences)

    @cached_property
    def _draws(self) -> np.ndarray:
        return generate_seeded_draws(self.config)

    def start(self, checkpoint: bytes | None) -> SeriesModel:
        model = SeriesModel(
            SpatialPooler(self._pooler_start),
            TemporalMemory.empty(),
            Forecaster(self.config),
            LastResult(),
        )
        if checkpoint is not None:
            state = unpack(checkpoint)
            model.pooler.restore(state["pooler"])
            model.forecaster.restore(state["forecaster"])
            model.memory = TemporalMemory(**state["memory"])
            model.last = _parse_last_result(state)
        return model

    def save(self, model: SeriesModel) -> dict:
        last_result = model.last._asdict()
        checkpoint = pack(
            pooler=model.pooler.dump(),
            memory=vars(model.memory),
            forecaster=model.forecaster.dump(),
            last={name: np.array(value) for name, value in last_result.items()},
        )
        return last_result | {"model": checkpoint}

    def feed(
        self, models: list[SeriesModel], batches: list[pa.RecordBatch]
    ) -> list[list[np.ndarray]]:
        return self.feed_pooled(models, batches, list(map(_pool, models, batches)))

    def feed_pooled(
        self,
        models: Sequence[SeriesModel],
        batches: Sequence[pa.RecordBatch],
        active_columns: Sequence[np.ndarray],
    ) -> list[list[np.ndarray]]:
        """Run the stages after spatial pooling, given the active columns of each batch."""
        config, results = self.config, []
        for model, batch, (columns, activity) in zip(
            models, batches, self._remember(models, active_columns)
        ):
            measurements = batch["measurement"].to_numpy()
            buckets = batch["bucket"].to_numpy()
            _, forecasts = model.forecaster.feed(
                activity.cells, activity.offsets, buckets, measurements
            )
            scores = activity.n_unpredicted / columns.shape[1]
            result, model.last = align(
                model.last,
                measurements,
                forecasts,
                scores,
                config.warmup_rows,
                config.error_lag,
            )
            results.append(list(result.values()))
        return results

    def _remember(
        self,
        models: Sequence[SeriesModel],
        active_columns: Sequence[np.ndarray],
        predict: bool = False,
    ) -> list[tuple[np.ndarray, MemoryActivity]]:
        memories = [model.memory for model in models]
        return list(
            zip(
                active_columns,
                update_memories(
                    self.config, self._draws, memories, active_columns, predict
                ),
            )
        )


@dataclass
class _Trial:
    saved: bytes | None
    scorer: Scorer | None = None
    model: SeriesModel | None = None


class MultiConfigScorer:
    """Scores each series with the config selected by its `setting` key column.

    The pooler does not depend on `cells_per_column`, so trials that differ only in that parameter share its output.
    """

    output = RESULT_SCHEMA

    def __init__(self, configs: Sequence[ModelConfig]) -> None:
        self.scorers = [Scorer(config) for config in configs]

    def start(self, checkpoint: bytes | None) -> _Trial:
        return _Trial(checkpoint)

    def save(self, trial: _Trial) -> dict:
        return (
            trial.scorer.save(trial.model) if trial.scorer else {"model": trial.saved}
        )

    def feed(
        self, trials: list[_Trial], batches: list[pa.RecordBatch]
    ) -> list[list[np.ndarray]]:
        for trial, batch in zip(trials, batches):
            if not trial.scorer:
                trial.scorer = self.scorers[batch["setting"][0].as_py()]
                trial.model = trial.scorer.start(trial.saved)
        results, inputs = {}, (
            [trial.model for trial in trials],
            batches,
            self._pool(trials, batches),
        )
        for scorer in {trial.scorer for trial in trials}:
            indices = [i for i, trial in enumerate(trials) if trial.scorer is scorer]
            results |= zip(
                indices,
                scorer.feed_pooled(
                    *([values[i] for i in indices] for values in inputs)
                ),
            )
        return [results[i] for i in range(len(trials))]

    @staticmethod
    def _pool(trials: list[_Trial], batches: list[pa.RecordBatch]) -> list[np.ndarray]:
        """Return each trial's active columns, running the pooler once per distinct config, synapse state and input."""
        cache, active_columns = {}, []
        for trial, batch in zip(trials, batches):
            pooler = trial.model.pooler
            arrays = (
                *_extract_inputs(batch),
                pooler.has_won,
                pooler.permanences[pooler.has_won],
            )
            cache_key = replace(trial.scorer.config, cells_per_column=1), *(
                array.tobytes() for array in arrays
            )
            if cache_key not in cache:
                cache[cache_key] = pooler, _pool(trial.model, batch)
            cached, columns = cache[cache_key]
            pooler.permanences[cached.has_won], pooler.has_won[:] = (
                cached.permanences[cached.has_won],
                cached.has_won,
            )
            active_columns.append(columns)
        return active_columns


class ColumnTracer(Scorer):
    """Runs only the spatial pooler, from the given permanences. `labels` holds the column IDs in ascending order."""

    output = "active_columns array<bigint>, total_overlap int"

    def __init__(
        self, config: ModelConfig, permanences: np.ndarray, labels: np.ndarray
    ) -> None:
        super().__init__(config, permanences)
        self.labels = labels

    def feed(
        self, models: list[SeriesModel], batches: list[pa.RecordBatch]
    ) -> list[list]:
        results = []
        for model, batch in zip(models, batches):
            overlaps = np.zeros(batch.num_rows, np.int32)
            results.append(
                [
                    matrix_to_list_array(
                        self.labels[
                            model.pooler.feed(*_extract_inputs(batch), overlaps)
                        ]
                    ),
                    overlaps,
                ]
            )
        return results


class CellTracer(ColumnTracer):
    """Runs the spatial pooler and temporal memory, and outputs their activations instead of a score."""

    output = "active_columns array<bigint>, active_cells array<bigint>, predicted_columns array<bigint>"

    def feed(
        self, models: list[SeriesModel], batches: list[pa.RecordBatch]
    ) -> list[list]:
        results = []
        cells_per_col = self.config.cells_per_column
        for columns, activity in self._remember(
            models, list(map(_pool, models, batches)), predict=True
        ):
            cells = (
                self.labels[activity.cells // cells_per_col] * cells_per_col
                + activity.cells % cells_per_col
            )
            predicted = self.labels[np.concatenate(activity.predicted_columns)]
            predicted_offsets = np.cumsum([0, *map(len, activity.predicted_columns)])
            results.append(
                [
                    matrix_to_list_array(self.labels[columns]),
                    pa.ListArray.from_arrays(activity.offsets, cells),
                    pa.ListArray.from_arrays(predicted_offsets, predicted),
                ]
            )
        return results


class ForecastLearner:
    """Predicts the most likely next bucket and its value from rows of `active_cells`, `bucket` and `measurement`."""

    output = "next_bucket int, prediction_next double"

    def __init__(self, config: ModelConfig) -> None:
        self.config = config

    def start(self, checkpoint: bytes | None) -> Forecaster:
        forecaster = Forecaster(self.config)
        if checkpoint is not None:
            forecaster.restore(unpack(checkpoint)["forecaster"])
        return forecaster

    def save(self, forecaster: Forecaster) -> dict:
        return {"model": pack(forecaster=forecaster.dump())}

    def feed(
        self, forecasters: list[Forecaster], batches: list[pa.RecordBatch]
    ) -> list[tuple]:
        results = []
        for forecaster, batch in zip(forecasters, batches):
            cells = batch["active_cells"].flatten().to_numpy()
            offsets = batch["active_cells"].offsets.to_numpy()
            buckets = batch["bucket"].to_numpy()
            measurements = batch["measurement"].to_numpy()
            results.append(
                forecaster.feed(cells, offsets - offsets[0], buckets, measurements)
            )
        return results


def load_last_result(checkpoint: bytes) -> LastResult:
    return _parse_last_result(unpack(checkpoint))


def _parse_last_result(state: dict[str, dict[str, np.ndarray]]) -> LastResult:
    return LastResult(**{name: value.item() for name, value in state["last"].items()})


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _pool(model: SeriesModel, piece: pa.RecordBatch) -> np.ndarray:
    return model.pooler.feed(*_extract_inputs(piece))


def _extract_inputs(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return piece["season"].to_numpy(), piece["bucket"].to_numpy()
