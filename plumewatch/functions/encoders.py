"""Sparse encodings of a measurement and of the season (Purdy 2016)."""

from __future__ import annotations

from plumewatch.model.config import DAYS_IN_RING, ModelConfig


def bucketize(value: str, low: str, high: str, n_buckets: int) -> str:
    """Clip `value` to [`low`, `high`] and return the index of the nearest of `n_buckets` evenly spaced levels."""
    step = f"(({high} - {low}) / {n_buckets - 1})"
    return f"int(floor((least(greatest({value}, {low}), {high}) - {low} + {step} / 2) / {step}))"


def bucket(value: str, config: ModelConfig) -> str:
    """Return the bucket index of a finite, non-null value, using the model's configured range."""
    return bucketize(
        value, f"{config.range_min}D", f"{config.range_max}D", config.n_buckets
    )


def get_season_centre(time: str, config: ModelConfig) -> str:
    """Map the day of the year to its position in the cyclic season encoding."""
    return f"int((dayofyear({time}) - 1) * {config.season_ring} div {DAYS_IN_RING})"


def value_bits(bucket_index: str, config: ModelConfig) -> str:
    """Return the contiguous active bits that encode a bucket. Nearby buckets share most of their bits."""
    return f"sequence({bucket_index}, {bucket_index} + {config.value_bits - 1})"


def season_bits(centre: str, config: ModelConfig) -> str:
    """Return the active bits around `centre` in ascending order, wrapping at the year boundary."""
    radius = config.season_bits // 2
    period = config.season_ring
    first = f"pmod({centre} - {radius}, {period})"
    last = f"pmod({centre} + {radius}, {period})"
    return f"if({first} <= {last}, sequence({first}, {last}), sequence(0, {last}) || sequence({first}, {period - 1}))"


def encode_input_bits(centre: str, bucket_index: str, config: ModelConfig) -> str:
    """Return the active bits of the full input vector in ascending order: season first, then measurement."""
    return f"concat({season_bits(centre, config)}, {value_bits(f'{bucket_index} + {config.season_ring}', config)})"


def format_positions(positions: str) -> str:
    """Format an array of positions as a comma-separated string."""
    return f"array_join(cast({positions} AS array<string>), ',')"
