"""Convert a model's raw forecasts and scores into the four output metrics, one batch of a series at a time."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class LastResult(NamedTuple):
    """The latest output row of a series, which holds all the state needed to align the next row."""

    record_number: int = -1
    prediction: float = 0.0
    error: float = 0.0
    anomaly: float = 0.0
    prediction_next: float = 0.0
    measurement: float = 0.0


RESULT_SCHEMA = "record_number bigint, prediction double, error double, anomaly double, prediction_next double"
LAST_RESULT_SCHEMA = f"{RESULT_SCHEMA}, measurement double"


def align(
    last_result: LastResult,
    measurements: np.ndarray,
    forecasts: np.ndarray,
    raw_scores: np.ndarray,
    warmup_rows: int = 2,
    error_lag: int = 1,
) -> tuple[dict[str, np.ndarray], LastResult]:
    """Return the output columns for the batch following `last_result`, along with the updated state.

    With `error_lag=1`, each row reports the previous row's prediction error.
    """
    record_numbers = np.arange(len(measurements)) + last_result.record_number + 1
    predictions = np.concatenate([[last_result.prediction_next], forecasts[:-1]])
    errors = np.abs(
        np.concatenate(
            [
                [last_result.prediction - last_result.measurement],
                predictions - measurements,
            ]
        )
    )
    is_warmed_up = record_numbers >= warmup_rows
    columns = {
        "record_number": record_numbers,
        "prediction": predictions,
        "error": np.where(is_warmed_up, errors[:-1] if error_lag else errors[1:], 0.0),
        "anomaly": np.where(is_warmed_up, raw_scores, 0.0),
        "prediction_next": forecasts,
    }
    return columns, LastResult(
        *(column[-1].item() for column in (*columns.values(), measurements))
    )
