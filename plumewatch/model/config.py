"""Configuration for the per-series model."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

DAYS_IN_RING = 366


@dataclass(frozen=True)
class ModelConfig:
    """All parameters that determine a model's output.

    Synapse strengths ("permanences") are stored as integers, so learning is exact and reproducible on
    any machine. The spatial pooler uses units of 0.0001 and the temporal memory uses units of 0.01.
    """

    seed: int = 42

    range_min: float = 0.0
    range_max: float = 0.1
    n_buckets: int = 101
    value_bits: int = 51
    season_bits: int = 31
    season_radius_days: float = 91.5

    n_columns: int = 2048
    n_active_columns: int = 40
    potential_share: float = 0.8
    pooler_connected: int = 1000
    pooler_strongest_start: int = 4000
    pooler_gain: int = 1
    pooler_loss: int = 5

    cells_per_column: int = 4
    new_synapses: int = 20
    memory_initial: int = 21
    memory_connected: int = 50
    memory_gain: int = 10
    memory_loss: int = 10
    match_threshold: int = 9
    activation_threshold: int = 12
    max_segments_per_cell: int = 128
    max_synapses_per_segment: int = 128

    learning_rate: float = 0.001
    bucket_value_weight: float = 0.3
    # Prevent floating-point error from pushing a forecast outside the range of observed measurements.
    clamp_averages: bool = True

    warmup_rows: int = 2
    error_lag: int = 1

    def __post_init__(self) -> None:
        checks = [
            (self.range_min < self.range_max, "range_min must be below range_max"),
            (self.n_buckets >= 2, "n_buckets must be at least 2"),
            (self.season_bits % 2 == 1, "season_bits must be odd"),
            (
                self.season_bits <= self.season_ring,
                "season_radius_days must not exceed a year",
            ),
            (
                0 < self.pooler_connected <= self.pooler_strongest_start <= 10_000,
                "pooler strengths are 1..10,000",
            ),
            (
                0 <= self.pooler_gain <= 10_000 and 0 <= self.pooler_loss <= 10_000,
                "pooler steps are 0..10,000",
            ),
            (
                0 < self.n_active_columns * self.cells_per_column < 4096,
                "1 to 4,095 cells may be active at once",
            ),
            (
                0 < self.match_threshold <= self.activation_threshold,
                "match_threshold must be 1..activation_threshold",
            ),
            (
                0 < self.new_synapses <= self.max_synapses_per_segment,
                "new_synapses must fit on a segment",
            ),
            (
                self.max_synapses_per_segment <= 255,
                "max_synapses_per_segment must not exceed 255",
            ),
            (
                0 <= self.memory_gain <= 25 and 0 <= self.memory_loss <= 100,
                "memory_gain is 0..25, memory_loss 0..100",
            ),
            (
                0 < self.memory_initial <= 100 and 0 < self.memory_connected <= 100,
                "memory strengths are 1..100",
            ),
            (self.error_lag in (0, 1), "error_lag must be 0 or 1"),
        ]
        for is_valid, message in checks:
            if not is_valid:
                raise ValueError(message)

    @property
    def season_ring(self) -> int:
        """Number of input bits in the cyclic day-of-year encoding."""
        return round(self.season_bits * DAYS_IN_RING / self.season_radius_days)

    @property
    def n_inputs(self) -> int:
        """Width of the input vector: the season encoding followed by the measurement encoding."""
        return self.season_ring + self.n_buckets + self.value_bits - 1

    def to_json(self) -> str:
        """Serialize to canonical JSON, stored with each saved model to prevent resuming with a different config."""
        return json.dumps(
            {name: float(value) for name, value in asdict(self).items()}, sort_keys=True
        )
