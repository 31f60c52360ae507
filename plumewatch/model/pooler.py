"""Spatial pooler (Cui, Ahmad and Hawkins 2017) with global inhibition and no boosting."""

from __future__ import annotations

import numpy as np

from plumewatch.model.config import ModelConfig

MAX_PERMANENCE = 10_000
NO_SYNAPSE = -1
ROW_PADDING = 16


def init_permanences(config: ModelConfig) -> np.ndarray:
    """Return initial permanences of shape (columns, input bits), with about half of the synapses connected.

    No permanence starts near the maximum. Otherwise unused synapses would be slow to disconnect, and a
    column trained on one value would keep winning for distant values, masking anomalies.
    """
    rng = np.random.RandomState(config.seed)
    shape = (config.n_columns, config.n_inputs)
    samples = rng.random_sample(shape)
    connected_perms = rng.randint(
        config.pooler_connected, config.pooler_strongest_start + 1, shape, np.int16
    )
    disconnected_perms = rng.randint(0, config.pooler_connected, shape, np.int16)
    permanences = np.where(
        samples < config.potential_share / 2, connected_perms, disconnected_perms
    )
    return np.where(samples < config.potential_share, permanences, NO_SYNAPSE)


class PoolerInitialState:
    """Initial synapses and derived lookup tables, shared by all poolers in a task.

    An input is always one season pattern plus one measurement pattern, so a column's overlap is
    the sum of two table entries. `rank` stores `column - overlap * stride` split into these two terms;
    the smallest sums win, with ties broken by the lower column index.
    """

    def __init__(
        self, config: ModelConfig, permanences: np.ndarray | None = None
    ) -> None:
        if permanences is None:
            permanences = init_permanences(config)
        self.config = config
        self.exists = permanences >= 0
        self.permanences = permanences.clip(
            0, MAX_PERMANENCE + config.pooler_loss
        ).astype(np.int16)
        self.n_winners = min(config.n_active_columns, len(permanences))
        self.stride = 1 << len(permanences).bit_length()

        ring_size = config.season_ring
        bit = np.arange(config.n_inputs)
        season_offset = (
            bit - np.arange(ring_size)[:, None] + config.season_bits // 2
        ) % ring_size
        bucket_offset = bit - ring_size - np.arange(config.n_buckets)[:, None]
        self.patterns = np.vstack(
            [
                (bit < ring_size) & (season_offset < config.season_bits),
                (bucket_offset >= 0) & (bucket_offset < config.value_bits),
            ]
        )
        self.rank = self.rank_of(self.patterns, permanences >= config.pooler_connected)
        self.rank[:ring_size] += np.arange(len(permanences), dtype=np.int32)

    def rank_of(self, patterns: np.ndarray, connected: np.ndarray) -> np.ndarray:
        """Return `-overlap * stride` with shape (patterns, columns). Sums this small are exact in float32."""
        return (patterns.astype(np.float32) @ connected.astype(np.float32).T).astype(
            np.int32
        ) * -self.stride

    def best(self, season_ranks: np.ndarray, bucket_ranks: np.ndarray) -> np.ndarray:
        """Return the unsorted ranks of the winning columns for one input."""
        ranks = season_ranks + bucket_ranks
        ranks.partition(self.n_winners - 1)
        return ranks[: self.n_winners]


class SpatialPooler:
    """Spatial pooler holding the synapse state for one series."""

    def __init__(self, start: PoolerInitialState) -> None:
        self.start = start
        self.permanences = start.permanences.copy()
        self.has_won = np.zeros(len(self.permanences), bool)

    def feed(
        self,
        seasons: np.ndarray,
        buckets: np.ndarray,
        overlaps: np.ndarray | None = None,
    ) -> np.ndarray:
        """Train on the inputs in order and return each row's winning columns, sorted ascending.

        `overlaps`, if given, is filled with each row's total overlap before learning. Learning an input never
        reduces its winners' overlap, so a run of identical inputs is applied as one update. The first row's
        overlap is derived from the winners' ranks, and later rows add the synapses that have connected since.
        """
        initial, config = self.start, self.start.config
        run_starts, run_lengths = _find_input_runs(
            seasons,
            buckets,
            MAX_PERMANENCE // max(config.pooler_gain, config.pooler_loss, 1),
        )
        pattern_ids, pattern_pairs = np.unique(
            np.stack([seasons, buckets + config.season_ring], 1)[run_starts],
            return_inverse=True,
        )
        patterns = initial.patterns[pattern_ids]
        rank_table = self._rank(pattern_ids)
        active_bits = patterns[pattern_pairs[:, 0]] | patterns[pattern_pairs[:, 1]]
        deltas = active_bits * np.int16(
            config.pooler_gain + config.pooler_loss
        ) - np.int16(config.pooler_loss)
        deltas *= run_lengths.astype(np.int16)[:, None]

        winner_ranks = np.empty((len(run_starts), initial.n_winners), np.int32)
        overlap_deltas = np.zeros(len(buckets) + 1, np.int64)
        pattern_ranks = list(rank_table)
        column_ranks = rank_table.T
        bit_weights = list(patterns.T.copy() * np.int32(initial.stride))
        lower_bound = np.zeros((initial.n_winners, config.n_inputs), np.int16)
        upper_bound = lower_bound + MAX_PERMANENCE
        threshold = np.array(config.pooler_connected, np.int16)
        column_mask = np.array(initial.stride - 1, np.int32)
        n_inputs = config.n_inputs
        may_exceed_max = (
            int(self.permanences.max(initial=0)) + len(buckets) * config.pooler_gain
            > MAX_PERMANENCE
        )
        # NumPy writes rows faster when each is viewed as a single void element.
        after = np.empty_like(lower_bound)
        row_dtype = np.dtype((np.void, n_inputs * lower_bound.itemsize))
        stored_rows = self.permanences.view(row_dtype)
        updated_rows = after.view(row_dtype)
        runs = zip(
            run_starts.tolist(),
            run_lengths.tolist(),
            pattern_pairs.tolist(),
            deltas,
            winner_ranks,
        )
        for run_start, run_length, (season, bucket), delta, run_ranks in runs:
            run_ranks[:] = initial.best(pattern_ranks[season], pattern_ranks[bucket])
            columns = (run_ranks & column_mask).astype(np.intp)
            before = self.permanences.take(columns, 0)
            np.maximum(np.add(before, delta, after), lower_bound, out=after)
            if may_exceed_max:
                np.minimum(after, upper_bound, out=after)
            stored_rows.put(columns, updated_rows)
            for crossing in (
                ((before >= threshold) != (after >= threshold))
                .ravel()
                .nonzero()[0]
                .tolist()
            ):
                column = columns.item(crossing // n_inputs)
                bit = crossing % n_inputs
                if initial.exists.item(column, bit):
                    ranks = column_ranks[column]
                    (np.subtract if delta.item(bit) > 0 else np.add)(
                        ranks, bit_weights[bit], ranks
                    )
                    if overlaps is not None and run_length > 1 and delta.item(bit) > 0:
                        rows_to_connect = -(
                            (before.item(crossing) - config.pooler_connected)
                            // config.pooler_gain
                        )
                        overlap_deltas[run_start + rows_to_connect] += 1
                        overlap_deltas[run_start + run_length] -= 1
        if overlaps is not None:
            overlaps[:] = overlap_deltas[:-1].cumsum() - (
                winner_ranks // initial.stride
            ).sum(axis=1).repeat(run_lengths)
        winners = winner_ranks & column_mask
        self.has_won[winners] = True
        winners.sort(axis=1)
        return winners.repeat(run_lengths, axis=0)

    def _rank(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the shared rank table's rows for `pattern_ids`, adjusted for this series' connection changes."""
        initial = self.start
        winners = np.flatnonzero(self.has_won)
        is_connected, was_connected = (
            perms[winners] >= initial.config.pooler_connected
            for perms in (self.permanences, initial.permanences)
        )
        # Pad the rows: a power-of-two length would map all of a column's entries to the same CPU cache set.
        rank_table = np.empty(
            (len(pattern_ids), len(self.permanences) + ROW_PADDING), np.int32
        )[:, :-ROW_PADDING]
        rank_table[:] = initial.rank[pattern_ids]
        rank_table[:, winners] += initial.rank_of(
            initial.patterns[pattern_ids],
            (is_connected & initial.exists[winners]).astype(np.int8) - was_connected,
        )
        return rank_table

    def dump(self) -> dict[str, np.ndarray]:
        """Return permanence deltas from the initial state. Only past winners differ, and deltas compress well."""
        winners = np.flatnonzero(self.has_won)
        deltas = (
            self.permanences[winners] - self.start.permanences[winners]
        ) * self.start.exists[winners]
        return {"won": winners.astype(np.int32), "change": deltas}

    def restore(self, state: dict[str, np.ndarray]) -> None:
        self.has_won[state["won"]] = True
        self.permanences[state["won"]] += state["change"]


def _find_input_runs(
    seasons: np.ndarray, buckets: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of identical inputs, split so each run's delta fits in int16."""
    is_run_start = np.arange(len(buckets)) % max_length == 0
    is_run_start[1:] |= (seasons[1:] != seasons[:-1]) | (buckets[1:] != buckets[:-1])
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(buckets))
