"""Unoptimised reference implementation using sets and dicts, for validating the vectorised model."""

import math
from collections import defaultdict

from plumewatch.model.memory import N_DRAWS, generate_seeded_draws


def encode_active_bits(config, season, bucket):
    radius = config.season_bits // 2
    ring_size = config.season_ring
    return {(season + offset) % ring_size for offset in range(-radius, radius + 1)} | {
        ring_size + bucket + offset for offset in range(config.value_bits)
    }


def run_spatial_pooler(config, permanences, inputs, learn=True):
    """Yield (active columns, their overlaps) per input; `permanences` maps each column to its permanence list."""
    synapses = {
        column: {
            bit: permanence
            for bit, permanence in enumerate(row)
            if permanence is not None and permanence >= 0
        }
        for column, row in permanences.items()
    }
    for season, bucket in inputs:
        active_bits = encode_active_bits(config, season, bucket)
        overlap = {
            column: sum(
                pool.get(bit, -1) >= config.pooler_connected for bit in active_bits
            )
            for column, pool in synapses.items()
        }
        active_columns = sorted(
            sorted(synapses, key=lambda column: (-overlap[column], column))[
                : config.n_active_columns
            ]
        )
        yield active_columns, [overlap[column] for column in active_columns]
        for column in active_columns if learn else ():
            for bit, permanence in synapses[column].items():
                delta = (
                    config.pooler_gain if bit in active_bits else -config.pooler_loss
                )
                synapses[column][bit] = min(10_000, max(0, permanence + delta))


def run_temporal_memory(config, column_sets):
    """Yield (active cells, bursting column count, predicted columns) per step.

    Each segment is (cell, synapses), where a synapse is [source cell, permanence].
    """
    cells_per_column = config.cells_per_column
    draws = generate_seeded_draws(config)
    segments, active_cells, winner_cells = [], set(), []

    def count_active_synapses(segment, min_permanence=1):
        return sum(
            source in active_cells and permanence >= min_permanence
            for source, permanence in segment[1]
        )

    def is_active(segment):
        return (
            count_active_synapses(segment, config.memory_connected)
            >= config.activation_threshold
        )

    def allocate_segment(cell):
        cell_segments = [segment for segment in segments if segment[0] == cell]
        if len(cell_segments) < config.max_segments_per_cell:
            segments.append(
                (cell, [[0, 0] for _ in range(config.max_synapses_per_segment)])
            )
            return segments[-1]
        weakest = min(
            cell_segments,
            key=lambda segment: sum(permanence for _, permanence in segment[1]),
        )
        for synapse in weakest[1]:
            synapse[1] = 0
        return weakest

    for step, columns in enumerate(column_sets):
        next_active = set()
        next_winners = set()
        learning_segments = []
        n_bursting = 0
        for column in columns:
            cells = range(column * cells_per_column, (column + 1) * cells_per_column)
            column_segments = [segment for segment in segments if segment[0] in cells]
            selected_segments = [
                segment for segment in column_segments if is_active(segment)
            ]
            if not selected_segments:
                n_bursting += 1
                next_active.update(cells)
                best_match = max(
                    column_segments, key=count_active_synapses, default=None
                )
                if (
                    best_match
                    and count_active_synapses(best_match) >= config.match_threshold
                ):
                    selected_segments = [best_match]
                else:
                    least_used = min(
                        cells,
                        key=lambda cell: sum(
                            segment[0] == cell for segment in column_segments
                        ),
                    )
                    next_winners.add(least_used)
                    selected_segments = (
                        [allocate_segment(least_used)] if winner_cells else []
                    )
            learning_segments += selected_segments
            next_winners.update(cell for cell, _ in selected_segments)

        for segment in learning_segments:
            cell, synapses = segment
            n_to_grow = max(
                0,
                min(config.new_synapses, len(columns)) - count_active_synapses(segment),
            )
            for synapse in synapses:
                if synapse[1]:
                    delta = (
                        config.memory_gain
                        if synapse[0] in active_cells
                        else -config.memory_loss
                    )
                    synapse[1] = min(100, max(0, synapse[1] + delta))
            existing_sources = {source for source, permanence in synapses if permanence}
            candidates = [
                source
                for _, source in sorted(
                    zip(draws[(step * 31 + cell) % N_DRAWS][1:], winner_cells)
                )
            ]
            new_sources = [
                source for source in candidates if source not in existing_sources
            ][:n_to_grow]
            for synapse, source in zip(
                sorted(synapses, key=lambda synapse: synapse[1]), new_sources
            ):
                synapse[:] = source, config.memory_initial

        active_cells, winner_cells = next_active | next_winners, sorted(next_winners)
        yield sorted(active_cells), n_bursting, sorted(
            {
                segment[0] // cells_per_column
                for segment in segments
                if is_active(segment)
            }
        )


def forecast(rows, learning_rate=0.001):
    """Yield the predicted next (bucket, value) for each (cells, bucket, measurement) row."""
    weights, bucket_values, prev_cells = defaultdict(float), {}, set()
    for cells, bucket, measurement in rows:
        bucket_values[bucket] = (
            0.7 * bucket_values[bucket] + 0.3 * measurement
            if bucket in bucket_values
            else measurement
        )
        exp_logits = {
            candidate: math.exp(sum(weights[cell, candidate] for cell in prev_cells))
            for candidate in bucket_values
        }
        total = sum(exp_logits.values())
        for cell in prev_cells:
            for candidate in bucket_values:
                weights[cell, candidate] += learning_rate * (
                    (candidate == bucket) - exp_logits[candidate] / total
                )
        prev_cells = set(cells or ()) - {None}
        logits = {
            candidate: sum(weights[cell, candidate] for cell in prev_cells)
            for candidate in bucket_values
        }
        predicted_bucket = min(
            candidate
            for candidate in bucket_values
            if logits[candidate] >= max(logits.values()) - 1e-12
        )
        yield predicted_bucket, bucket_values[predicted_bucket]
