"""Temporal memory (Hawkins and Ahmad 2016): learns transitions between sets of active columns.

A single step of one series is too small to vectorize efficiently, so the series of an Arrow batch are
processed as one combined memory in which each has its own column range. The series remain independent.
A series with slowly changing input, such as a high-frequency device, runs separately with incremental updates.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumewatch.model.config import ModelConfig

MAX_PERMANENCE = 100
N_DRAWS = 509
LOW_BITS = 12
LOW_MASK = np.int32((1 << LOW_BITS) - 1)
EXCLUDED_DRAW = np.iinfo(np.int32).max
BYTE_ONES = np.full(32, 0x0101010101010101, np.uint64)
TOP_BYTE_SHIFT = np.array(56, np.uint64)
MIN_ARROW_LOOKUPS = 20_000
SPARE_SEGMENTS = 256
CHUNK_ROWS = 1024
MIN_REPETITIVE_ROWS = 64
REPETITIVE_RATIO = 0.3
MAX_TALLY_BYTES = 1 << 27
NEVER_ACTIVE = 255
MIN_INACTIVE_SEGMENTS = 48


@dataclass
class TemporalMemory:
    """Temporal memory state for one series. Segment i belongs to `cell[i]`; a `strength` of 0 marks an empty slot."""

    n_rows: np.ndarray
    cell: np.ndarray
    source: np.ndarray
    strength: np.ndarray
    active: np.ndarray
    learners: np.ndarray

    @classmethod
    def empty(cls) -> TemporalMemory:
        no_cells = np.zeros(0, np.int32)
        return cls(
            np.zeros(1, np.int64),
            no_cells,
            no_cells.reshape(0, 0),
            np.zeros((0, 0), np.int8),
            no_cells,
            no_cells,
        )

    def absorb(self, subset: TemporalMemory, segments: np.ndarray) -> None:
        """Merge a trained subset back into this memory, updating its original `segments` and appending new ones."""
        n_segments = len(self.cell) + len(subset.cell) - len(segments)
        indices = np.concatenate([segments, np.arange(len(self.cell), n_segments)])
        width = max(self.strength.shape[1], subset.strength.shape[1])
        self.cell = np.concatenate([self.cell, subset.cell[len(segments) :]])
        self.source, self.strength = (
            _grow_array(array, n_segments, width)
            for array in (self.source, self.strength)
        )
        self.source[indices] = _grow_array(subset.source, len(indices), width)
        self.strength[indices] = _grow_array(subset.strength, len(indices), width)
        self.n_rows, self.active, self.learners = (
            subset.n_rows,
            subset.active,
            subset.learners,
        )


@dataclass
class MemoryActivity:
    """Per-row output of a temporal memory. Row i's active cells are `cells[offsets[i] : offsets[i + 1]]`."""

    cells: np.ndarray
    offsets: np.ndarray
    n_unpredicted: np.ndarray
    predicted_columns: list[np.ndarray]


def generate_seeded_draws(config: ModelConfig) -> np.ndarray:
    """Precompute random sort keys for sampling presynaptic cells.

    Keys are selected by row number and cell, so no RNG state needs to be persisted.
    """
    n_candidates = config.n_active_columns * config.cells_per_column + 1
    draws = (
        np.random.RandomState(config.seed).randint(
            0, 1 << 18, (N_DRAWS, n_candidates), np.int32
        )
        << LOW_BITS
    )
    draws += np.arange(n_candidates, dtype=np.int32)
    draws[:, 0] = EXCLUDED_DRAW
    return draws


def update_memories(
    config: ModelConfig,
    draws: np.ndarray,
    memories: list[TemporalMemory],
    columns: list[np.ndarray],
    predict: bool = False,
) -> list[MemoryActivity]:
    """Update each memory in place from its input array of shape (rows, active columns).

    Scoring evaluates only segments in active columns; set `predict` to also return all predicted columns.
    """
    batch_indices = [
        index
        for index, rows in enumerate(columns)
        if len(columns) > 1 and not _is_repetitive(rows)
    ]
    batch_indices.sort(key=lambda index: -len(columns[index]))
    activities = {}
    if len(batch_indices) > 1:
        batch = _MemoryBatch(
            config, draws, [memories[index] for index in batch_indices]
        )
        activities = dict(
            zip(
                batch_indices,
                batch.run([columns[index] for index in batch_indices], predict),
            )
        )
    return [
        activities.get(index)
        or _update_single_memory(config, draws, memory, rows, predict)
        for index, (memory, rows) in enumerate(zip(memories, columns))
    ]


def _is_repetitive(columns: np.ndarray) -> bool:
    """Return whether the rows have few distinct column sets. This heuristic affects only speed, never results."""
    row_hashes = np.square(columns, dtype=np.int64).sum(axis=1)
    return len(columns) >= MIN_REPETITIVE_ROWS and len(
        set(row_hashes.tolist())
    ) <= REPETITIVE_RATIO * len(columns)


def _update_single_memory(
    config: ModelConfig,
    draws: np.ndarray,
    memory: TemporalMemory,
    columns: np.ndarray,
    predict: bool,
) -> MemoryActivity:
    """Process rows in chunks, using only the segments each chunk can train or activate, regardless of model size."""
    cells_per_column, activities = config.cells_per_column, []
    for rows in np.array_split(columns, -(-len(columns) // CHUNK_ROWS)):
        reachable = np.zeros(config.n_columns, bool)
        reachable[rows] = reachable[memory.active // cells_per_column] = True
        reachable = reachable.repeat(cells_per_column)
        is_relevant = reachable[memory.cell]
        if predict:
            connected = reachable[memory.source] & (
                memory.strength >= config.memory_connected
            )
            is_relevant |= (
                np.count_nonzero(connected, axis=1) >= config.activation_threshold
            )
        segments = np.flatnonzero(is_relevant)
        subset = replace(
            memory,
            cell=memory.cell[segments],
            source=memory.source[segments],
            strength=memory.strength[segments],
        )
        fits_budget = (
            np.count_nonzero(reachable) * (len(segments) + rows.size) <= MAX_TALLY_BYTES
        )
        incremental = fits_budget and (predict or _is_repetitive(rows))
        runner = (
            _IncrementalMemory(config, draws, subset, reachable)
            if incremental
            else _SingleMemory(config, draws, [subset])
        )
        activities += runner.run([rows], predict)
        memory.absorb(subset, segments)
    return MemoryActivity(
        np.concatenate([activity.cells for activity in activities]),
        np.concatenate(
            [[0], *(np.diff(activity.offsets) for activity in activities)]
        ).cumsum(),
        np.concatenate([activity.n_unpredicted for activity in activities]),
        [row for activity in activities for row in activity.predicted_columns],
    )


def _count_true_per_row(mask: np.ndarray) -> np.ndarray:
    """Count true entries per row, eight at a time: multiplying by 0x0101...01 sums a word's bytes into its top byte."""
    words = mask.view(np.uint64)
    return (words.dot(BYTE_ONES[: words.shape[1]]) >> TOP_BYTE_SHIFT).view(np.int64)


def _round_up_to_word(width: int) -> int:
    return -(-width // 8) * 8


def _grow_array(array: np.ndarray, *shape: int) -> np.ndarray:
    padded = np.zeros(shape, array.dtype)
    padded[tuple(map(slice, array.shape))] = array
    return padded


class _MemoryBatch:
    """A batch of memories mapped into one cell index space. Segment 0 is an empty sentinel that pads `by_column`."""

    def __init__(
        self, config: ModelConfig, draws: np.ndarray, memories: list[TemporalMemory]
    ) -> None:
        self.config = config
        self.draws = draws
        self.memories = memories
        self.n_cells = config.n_columns * config.cells_per_column
        self.first_cell = np.arange(len(memories) + 1) * self.n_cells
        self.n_rows = np.concatenate([memory.n_rows for memory in memories])
        if any(
            memory.source.view(np.uint32).max(initial=0) >= self.n_cells
            for memory in memories
        ):
            raise ValueError(
                "a memory has synapses from cells that these settings do not have"
            )
        memory_offsets = list(zip(memories, self.first_cell))
        self.cell = np.concatenate(
            [[0], *(memory.cell + offset for memory, offset in memory_offsets)]
        )
        self.active = np.concatenate(
            [memory.active + offset for memory, offset in memory_offsets]
        )
        self.learners = np.concatenate(
            [memory.learners + offset for memory, offset in memory_offsets]
        )
        self.active_mask = np.zeros(self.first_cell[-1], np.int8)
        self.active_mask[self.active] = -1
        self.choice_of_cell = np.zeros(self.first_cell[-1], np.int16)
        self.cells_of_column = np.arange(self.first_cell[-1]).reshape(
            -1, config.cells_per_column
        )
        gain_plus_loss = config.memory_gain + config.memory_loss
        constants = (0, config.memory_connected, config.memory_loss, gain_plus_loss)
        self.zero, self.connected, self.loss, self.swing = (
            np.array(value, np.int8) for value in constants
        )
        self.floor = self.ceiling = np.zeros(0, np.int8)

        width = _round_up_to_word(
            max(config.new_synapses, *(memory.strength.shape[1] for memory in memories))
        )
        self.source = np.zeros((len(self.cell), width), np.int32)
        self.strength = np.zeros((len(self.cell), width), np.int8)
        self.n_segments = 1
        for memory, offset in memory_offsets:
            block = np.s_[
                self.n_segments : self.n_segments + len(memory.cell),
                : memory.strength.shape[1],
            ]
            self.source[block], self.strength[block] = (
                memory.source + offset,
                memory.strength,
            )
            self.n_segments += len(memory.cell)

        segment_columns = self.cell[1:] // config.cells_per_column
        self.load = np.bincount(self.cell[1:], minlength=self.first_cell[-1]).reshape(
            -1, config.cells_per_column
        )
        self.depth = np.bincount(segment_columns, minlength=len(self.load))
        occupied = np.arange(self.depth.max() + 1) < self.depth[:, None]
        self.by_column = np.zeros(occupied.shape, np.intp)
        self.by_column[occupied] = segment_columns.argsort(kind="stable") + 1
        self.is_able = np.zeros(len(self.cell), bool)
        self.taught = np.zeros(0, np.intp)

    def run(self, columns: list[np.ndarray], predict: bool) -> list[MemoryActivity]:
        """Process all series in lockstep. They must be sorted longest first, so unfinished series form a prefix."""
        config = self.config
        lengths = np.array([len(rows) for rows in columns])
        row_steps = np.concatenate([np.arange(length) for length in lengths])
        step_order = row_steps.argsort(kind="stable")
        inputs = np.concatenate(
            [rows + index * config.n_columns for index, rows in enumerate(columns)]
        )[step_order]
        learning = np.zeros((*inputs.shape, config.cells_per_column), bool)
        bursting = np.zeros(inputs.shape, bool)
        self.wanted = min(config.new_synapses, inputs.shape[1])
        if predict:
            self._mark_able(np.arange(self.n_segments))

        step_offsets = np.concatenate([[0], np.bincount(row_steps).cumsum()])
        predictions = [[] for _ in columns]
        previous_input = b""
        converged = False
        for step, (start, end) in enumerate(pairwise(step_offsets.tolist())):
            current_input = inputs[start:end].tobytes()
            repeated = current_input == previous_input
            previous_input = current_input
            if converged and repeated:
                learning[start:end] = learning[2 * start - end : start]
            else:
                cells = learning[start:end].reshape(-1, config.cells_per_column)
                converged = self._step(
                    step,
                    inputs[start:end].ravel(),
                    cells,
                    bursting[start:end].ravel(),
                    repeated,
                )
                step_predictions = (
                    self._predicted_columns(end - start) if predict else ()
                )
            for rows, row in zip(predictions, step_predictions):
                rows.append(row)

        activities = []
        for index, series in enumerate(columns):
            rows = step_offsets[: len(series)] + index
            cells = (
                series[..., None] * config.cells_per_column
                + np.arange(config.cells_per_column)
            ).astype(np.int32)
            is_active = learning[rows] | bursting[rows][..., None]
            offsets = np.concatenate(
                [[0], np.count_nonzero(is_active, axis=(1, 2)).cumsum()]
            )
            activities.append(
                MemoryActivity(
                    cells[is_active],
                    offsets,
                    bursting[rows].sum(axis=1),
                    predictions[index],
                )
            )
            self._write_back(
                index,
                len(series),
                cells[-1][is_active[-1]],
                cells[-1][learning[rows[-1]]],
            )
        return activities

    def _step(
        self,
        step: int,
        columns: np.ndarray,
        learning: np.ndarray,
        bursting: np.ndarray,
        repeated: bool,
    ) -> bool:
        """Fill the `learning` and `bursting` masks in place; return whether repeating the input would be a no-op."""
        segment_table = self.by_column.take(columns, 0)
        positions = segment_table.astype(bool).ravel().nonzero()[0]
        segments = segment_table.take(positions)
        segment_columns = positions // segment_table.shape[1]
        perms = self.strength.take(segments, 0)
        active_perms = perms & self._of_sources(self.active_mask, segments)
        selected = (
            _count_true_per_row(active_perms >= self.connected)
            >= self.config.activation_threshold
        ).nonzero()[0]
        bursting.fill(True)
        bursting[segment_columns.take(selected)] = False

        unmatched = burst_indices = bursting.nonzero()[0]
        if len(burst_indices):
            overlaps = np.zeros(segment_table.shape, np.int64)
            overlaps.ravel()[positions] = _count_true_per_row(active_perms > self.zero)
            best = (
                overlaps.take(burst_indices, 0).argmax(axis=1)
                + burst_indices * segment_table.shape[1]
            )
            matched = overlaps.take(best) >= self.config.match_threshold
            selected = np.concatenate([selected, positions.searchsorted(best[matched])])
            unmatched = burst_indices[~matched]

        segments = segments.take(selected)
        before = perms.take(selected, 0)
        active_synapses = active_perms.take(selected, 0) > self.zero
        after = self._reinforced(before, active_synapses)
        self._set_strengths(segments, before, after)
        cells = self.cells_of_column.take(columns, 0)
        n_active = _count_true_per_row(active_synapses)
        prev_active = self.active
        self.active_mask[prev_active] = 0
        self.active_mask[self.cell.take(segments)] = -1
        if len(unmatched):
            least_used_cells = cells[
                unmatched, self.load.take(columns.take(unmatched), 0).argmin(axis=1)
            ]
            self.active_mask[least_used_cells] = -1
            if step == 0:
                least_used_cells = least_used_cells[
                    self.n_rows[least_used_cells // self.n_cells] > 0
                ]
            segments = np.concatenate([segments, self._add_segments(least_used_cells)])
            n_active = np.concatenate(
                [n_active, np.zeros(len(least_used_cells), np.int64)]
            )
        to_grow = (n_active < self.wanted).nonzero()[0]
        if len(to_grow):
            self._grow(
                step, segments.take(to_grow), self.wanted - n_active.take(to_grow)
            )

        learning[:], self.taught = self.active_mask.take(cells), segments
        self.active = self.learners = cells[learning]
        if len(burst_indices):
            self.active = np.concatenate(
                [self.learners, cells.take(burst_indices, 0).ravel()]
            )
            self.active_mask[self.active] = -1
        is_stable = repeated and not len(to_grow) and not len(burst_indices)
        return (
            is_stable
            and prev_active.tobytes() == self.active.tobytes()
            and before.tobytes() == after.tobytes()
        )

    def _of_sources(self, cell_values: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Look up `cell_values` for each synapse's presynaptic cell.

        Arrow has higher call overhead, but unlike NumPy it does not upcast the indices.
        """
        sources = self.source.take(segments, 0)
        if sources.size < MIN_ARROW_LOOKUPS:
            return cell_values.take(sources, mode="wrap")
        values = pc.take(
            pa.array(cell_values), pa.array(sources.ravel()), boundscheck=False
        )
        return values.to_numpy().reshape(sources.shape)

    def _reinforced(
        self, before: np.ndarray, active_synapses: np.ndarray
    ) -> np.ndarray:
        """Return permanences incremented for active synapses and decremented for all others.

        NumPy clips several times faster with array bounds than with scalar bounds.
        """
        after = active_synapses.view(np.int8) * self.swing - self.loss + before
        flat = after.ravel()
        if len(flat) > len(self.floor):
            self.floor, self.ceiling = (
                np.full(2 * len(flat), bound, np.int8) for bound in (0, MAX_PERMANENCE)
            )
        np.minimum(
            np.maximum(flat, self.floor[: len(flat)], out=flat),
            self.ceiling[: len(flat)],
            out=flat,
        )
        return after

    def _set_strengths(
        self, segments: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> None:
        self.strength[segments] = after

    def _set_synapses(self, slots: np.ndarray, sources: np.ndarray) -> None:
        self.source.ravel()[slots] = sources
        self.strength.ravel()[slots] = self.config.memory_initial

    def _add_segments(self, cells: np.ndarray) -> np.ndarray:
        """Add an empty segment to each cell. A cell at capacity reuses its segment with the lowest total permanence."""
        at_capacity = self.load.take(cells) >= self.config.max_segments_per_cell
        reused = []
        for cell in cells[at_capacity]:
            column_segments = self.by_column[cell // self.config.cells_per_column]
            cell_segments = column_segments[
                (column_segments > 0) & (self.cell[column_segments] == cell)
            ]
            reused.append(
                cell_segments[self.strength[cell_segments].sum(axis=1).argmin()]
            )
        if reused:
            self._set_strengths(
                np.array(reused),
                self.strength[reused],
                np.zeros_like(self.strength[reused]),
            )
            cells = cells[~at_capacity]

        segments = np.arange(self.n_segments, self.n_segments + len(cells))
        self.n_segments += len(cells)
        if self.n_segments > len(self.cell):
            self._reserve(
                self.n_segments * 5 // 4 + SPARE_SEGMENTS, self.source.shape[1]
            )
        columns = cells // self.config.cells_per_column
        segment_counts = self.depth.take(columns)
        if np.count_nonzero(segment_counts == self.by_column.shape[1]):
            self.by_column = _grow_array(
                self.by_column, len(self.by_column), self.by_column.shape[1] + 4
            )
        self.by_column[columns, segment_counts] = segments
        self.depth[columns] = segment_counts + 1
        self.load.ravel()[cells] += 1
        self.cell[segments] = cells
        return np.concatenate([segments, reused]) if reused else segments

    def _grow(self, step: int, segments: np.ndarray, n_new: np.ndarray) -> None:
        """Grow `n_new` synapses in each segment's lowest-permanence slots.

        Sources are the previous learning cells, excluding those the segment already has a synapse from.
        """
        perms = self.strength.take(segments, 0)
        in_use = perms > self.zero
        rows = np.arange(len(segments)).repeat(n_new)
        ranks = np.arange(len(rows)) - (n_new.cumsum() - n_new).take(rows)
        sources = self._draw_sources(step, segments, in_use, rows, ranks)

        max_synapses = self.config.max_synapses_per_segment
        required_width = min(
            max((_count_true_per_row(in_use) + n_new).tolist()), max_synapses
        )
        if perms.shape[1] < required_width:
            self._reserve(len(self.cell), _round_up_to_word(required_width))
            perms = self.strength.take(segments, 0)
        width = perms.shape[1]
        sort_keys = (perms.astype(np.int32) << LOW_BITS) + np.arange(
            width, dtype=np.int32
        )
        sort_keys[:, :max_synapses].sort(axis=1)
        slots = (sort_keys.take(rows * width + ranks) & LOW_MASK) + (
            segments * width
        ).take(rows)
        self._set_synapses(slots, sources)

    def _draw_sources(
        self,
        step: int,
        segments: np.ndarray,
        in_use: np.ndarray,
        rows: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        """Return the presynaptic cell at the given rank in the random order for each of `segments[rows]`.

        The candidates are the series' learning cells, numbered from 1.
        """
        series, cell = np.divmod(self.cell.take(segments), self.n_cells)
        offsets = self.learners.searchsorted(self.first_cell) - 1
        n_candidates = offsets[1:] - offsets[:-1]
        self.choice_of_cell[self.learners] = np.arange(len(self.learners)) - offsets[
            :-1
        ].repeat(n_candidates)
        existing = self._of_sources(self.choice_of_cell, segments) * in_use
        self.choice_of_cell[self.learners] = 0

        width = max(n_candidates.tolist()) + 1
        sort_keys = self.draws[
            ((self.n_rows + step).take(series) * 31 + cell) % N_DRAWS, :width
        ]
        sort_keys[np.arange(width) > n_candidates.take(series)[:, None]] = EXCLUDED_DRAW
        sort_keys.ravel()[
            existing + np.arange(0, sort_keys.size, width)[:, None]
        ] = EXCLUDED_DRAW
        sort_keys.sort(axis=1)
        return self.learners.take(
            (sort_keys.take(rows * width + ranks) & LOW_MASK)
            + offsets.take(series).take(rows)
        )

    def _reserve(self, n_segments: int, width: int) -> None:
        used = slice(self.n_segments)
        self.cell, self.is_able = _grow_array(self.cell[used], n_segments), _grow_array(
            self.is_able[used], n_segments
        )
        self.source = _grow_array(self.source[used], n_segments, width)
        self.strength = _grow_array(self.strength[used], n_segments, width)

    def _mark_able(self, segments: np.ndarray) -> None:
        n_connected = _count_true_per_row(
            self.strength.take(segments, 0) >= self.connected
        )
        self.is_able[segments] = n_connected >= self.config.activation_threshold

    def _predicted_columns(self, n_running: int) -> list[np.ndarray]:
        """Return the predicted columns for each running series.

        Only segments with enough connected synapses can activate, and only learning changes that eligibility.
        """
        config = self.config
        self._mark_able(self.taught)
        segments = self.is_able.nonzero()[0]
        segments = segments[self.cell.take(segments) < self.first_cell[n_running]]
        active_perms = self.strength.take(segments, 0) & self._of_sources(
            self.active_mask, segments
        )
        active_segments = segments[
            _count_true_per_row(active_perms >= self.connected)
            >= config.activation_threshold
        ]
        predicted = np.zeros((n_running, config.n_columns), bool)
        predicted.put(self.cell.take(active_segments) // config.cells_per_column, True)
        return [row.nonzero()[0] for row in predicted]

    def _write_back(
        self,
        index: int,
        n_rows: int,
        active_cells: np.ndarray,
        learning_cells: np.ndarray,
    ) -> None:
        memory = self.memories[index]
        offset = self.first_cell[index]
        segments = (
            np.flatnonzero(self.cell[1 : self.n_segments] // self.n_cells == index) + 1
        )
        width = np.flatnonzero(self.strength[segments].any(axis=0)).max(initial=-1) + 1
        memory.strength = self.strength[segments, :width]
        memory.source = (self.source[segments, :width] - offset).astype(np.int32) * (
            memory.strength > 0
        )
        memory.cell = (self.cell[segments] - offset).astype(np.int32)
        memory.n_rows, memory.active, memory.learners = (
            memory.n_rows + n_rows,
            active_cells,
            learning_cells,
        )


class _SingleMemory(_MemoryBatch):
    """Specialization for one memory, as in streaming, where devices are processed individually. Skips series offsets."""

    def _draw_sources(
        self,
        step: int,
        segments: np.ndarray,
        in_use: np.ndarray,
        rows: np.ndarray,
        ranks: np.ndarray,
    ) -> np.ndarray:
        width = len(self.learners) + 1
        self.choice_of_cell[self.learners] = np.arange(1, width, dtype=np.int16)
        existing = self._of_sources(self.choice_of_cell, segments) * in_use
        self.choice_of_cell.put(self.learners, 0)

        sort_keys = self.draws[
            (self.cell.take(segments) + (self.n_rows.item() + step) * 31) % N_DRAWS,
            :width,
        ]
        sort_keys.put(
            existing + np.arange(0, sort_keys.size, width)[:, None], EXCLUDED_DRAW
        )
        sort_keys.sort(axis=1)
        return self.learners.take((sort_keys[rows, ranks] & LOW_MASK) - 1)


class _IncrementalMemory(_SingleMemory):
    """A single memory that incrementally maintains each segment's count of active connected synapses in `tally`.

    `wired` is an adjacency matrix from each cell that can become active to the segments it is connected to.
    An input row with no bursting columns therefore updates only the active segments that have not saturated.
    In a mature memory most segments are saturated: all synapses are at maximum permanence, and `rest` stores their count.
    """

    def __init__(
        self,
        config: ModelConfig,
        draws: np.ndarray,
        memory: TemporalMemory,
        reachable: np.ndarray,
    ) -> None:
        super().__init__(config, draws, [memory])
        self.row_of_cell = reachable.cumsum() * reachable
        self.wired = np.zeros(
            (np.count_nonzero(reachable) + 1, len(self.cell)), np.uint8
        )
        self.rest = np.zeros(len(self.cell), np.uint8)
        self.open_bar = min(config.activation_threshold - 1, NEVER_ACTIVE)
        self.can_rest = config.memory_gain > 0 and config.memory_loss > 0
        self.bars: dict[bytes, np.ndarray] = {}
        self.outcomes: dict[tuple[bytes, bytes], tuple | None] = {}
        self._wire(np.flatnonzero(self.strength >= self.connected), 1)
        self._recount()

    def _step(
        self,
        step: int,
        columns: np.ndarray,
        learning: np.ndarray,
        bursting: np.ndarray,
        repeated: bool,
    ) -> bool:
        input_key = columns.tobytes()
        if (thresholds := self.bars.get(input_key)) is None:
            thresholds = self.bars[input_key] = np.full(
                len(self.cell), NEVER_ACTIVE, np.uint8
            )
            thresholds[self.by_column.take(columns, 0).ravel()] = self.open_bar
        is_active = self.tally > thresholds
        cache_key = np.packbits(is_active).tobytes(), input_key
        if cache_key not in self.outcomes:
            self.outcomes[cache_key] = self._outcome(is_active.nonzero()[0], columns)
        if not (outcome := self.outcomes[cache_key]):
            super()._step(step, columns, learning, bursting, repeated)
            self.rest[self.taught] = 0
            self._recount()
            return False

        segments = (is_active & (self.tally != self.rest)).nonzero()[0]
        has_learned = len(segments) > 0 and self._teach(step, segments)
        learning[:], active_cells, row_mask = outcome
        is_unchanged = row_mask.tobytes() == self.tallied.tobytes()
        if not is_unchanged:
            self.active_mask[self.active] = 0
            self.active_mask[active_cells] = -1
            self._retally(np.add, (row_mask > self.tallied).nonzero()[0])
            self._retally(np.subtract, (row_mask < self.tallied).nonzero()[0])
            self.tallied = row_mask
        self.active = self.learners = active_cells
        return repeated and is_unchanged and not has_learned

    def _retally(self, op: np.ufunc, rows: np.ndarray) -> None:
        if len(rows):
            op(
                self.tally,
                np.add.reduce(self.wired.take(rows, 0), 0, np.uint8),
                self.tally,
            )

    def _teach(self, step: int, segments: np.ndarray) -> bool:
        """Reinforce active segments and return whether any changed.

        An unchanged segment can be skipped until one of its presynaptic cells is inactive.
        """
        before = self.strength.take(segments, 0)
        active_synapses = (
            before & self._of_sources(self.active_mask, segments)
        ) > self.zero
        after = self._reinforced(before, active_synapses)
        self._set_strengths(segments, before, after)
        n_active = _count_true_per_row(active_synapses)
        track_saturation = self.can_rest and len(segments) >= MIN_INACTIVE_SEGMENTS
        self.rest[segments] = (
            np.where(_count_true_per_row(before != after), 0, n_active)
            if track_saturation
            else 0
        )
        to_grow = (n_active < self.wanted).nonzero()[0]
        if len(to_grow):
            self.rest[segments.take(to_grow)] = 0
            self._grow(
                step, segments.take(to_grow), self.wanted - n_active.take(to_grow)
            )
        return len(to_grow) > 0 or before.tobytes() != after.tobytes()

    def _outcome(self, segments: np.ndarray, columns: np.ndarray) -> tuple | None:
        """Return the active segments' cells as (per-column mask, indices, `wired` row mask), or None on a burst."""
        is_active = np.zeros(self.n_cells, bool)
        is_active[self.cell.take(segments)] = True
        cells = self.cells_of_column.take(columns, 0)
        learning = is_active.take(cells)
        if np.count_nonzero(learning.any(axis=1)) < len(columns):
            return None
        active_cells = cells[learning]
        return learning, active_cells, self._rows_of(active_cells)

    def _rows_of(self, cells: np.ndarray) -> np.ndarray:
        row_mask = np.zeros(len(self.wired), bool)
        row_mask[self.row_of_cell.take(cells)] = True
        return row_mask

    def _recount(self) -> None:
        self.tallied = self._rows_of(self.active_mask.view(bool).nonzero()[0])
        self.tally = np.add.reduce(self.wired.compress(self.tallied, 0), dtype=np.uint8)

    def _add_segments(self, cells: np.ndarray) -> np.ndarray:
        self.bars.clear()
        return super()._add_segments(cells)

    def _wire(self, slots: np.ndarray, flag: int) -> None:
        self.wired[
            self.row_of_cell.take(self.source.take(slots)),
            slots // self.source.shape[1],
        ] = flag

    def _set_strengths(
        self, segments: np.ndarray, before: np.ndarray, after: np.ndarray
    ) -> None:
        """Store permanences and update `wired` and `tally` for synapses that cross the connection threshold.

        Newly connected synapses are always active, so they are counted. Newly disconnected ones were
        inactive, so there is nothing to subtract.
        """
        self.strength[segments] = after
        connected = after >= self.connected
        crossings = ((before >= self.connected) != connected).ravel().nonzero()[0]
        if len(crossings):
            row, slot = np.divmod(crossings, after.shape[1])
            changed_segments = segments.take(row)
            flags = connected.take(crossings).view(np.uint8)
            self.wired[
                self.row_of_cell.take(self.source[changed_segments, slot]),
                changed_segments,
            ] = flags
            np.add.at(self.tally, changed_segments, flags)

    def _set_synapses(self, slots: np.ndarray, sources: np.ndarray) -> None:
        evicted = slots[self.strength.take(slots) >= self.connected]
        starts_connected = self.config.memory_initial >= self.config.memory_connected
        if len(evicted):
            self._wire(evicted, 0)
        super()._set_synapses(slots, sources)
        if starts_connected:
            self._wire(slots, 1)
        if starts_connected or len(evicted):
            self._recount()

    def _reserve(self, n_segments: int, width: int) -> None:
        super()._reserve(n_segments, width)
        if n_segments > len(self.rest):
            self.wired = _grow_array(self.wired, len(self.wired), n_segments)
            self.rest = _grow_array(self.rest, n_segments)

    def _predicted_columns(self, n_running: int) -> list[np.ndarray]:
        predicted = np.zeros(self.config.n_columns, bool)
        predicted[
            self.cell[self.tally > self.open_bar] // self.config.cells_per_column
        ] = True
        return [predicted.nonzero()[0]]
