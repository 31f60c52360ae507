"""Derive the four published score columns from stored raw model output using window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumewatch.operators.ordered import WindowedRows
from plumewatch.schema import SCORE_FIELDS


def align_scores(
    inferences: DataFrame, warmup_rows: int = 2, error_lag: int = 1
) -> DataFrame:
    """Add `record_number` and the four score columns, derived from `measurement`, `forecast` and `raw_score`.

    `prediction` is the previous row's forecast. `error` is the absolute prediction error lagged by
    `error_lag` rows. Both `error` and `anomaly` are 0 for a device's first `warmup_rows` rows.
    """
    scores = align_ordered_scores(
        WindowedRows(inferences, before=error_lag + 1), warmup_rows, error_lag
    )
    return scores.select(*inferences.columns, "record_number", *SCORE_FIELDS)


def align_ordered_scores(
    windowed: WindowedRows, warmup_rows: int, error_lag: int
) -> DataFrame:
    """Compute the `align_scores` columns for rows already prepared with a lookback of `error_lag + 1` rows."""
    forecast = F.ifnull("forecast", F.lit(0.0))
    lagged_prediction = F.lag(forecast, error_lag + 1, 0.0).over(windowed.window)
    lagged_measurement = F.lag("measurement", error_lag, 0.0).over(windowed.window)
    is_past_warmup = windowed.position >= warmup_rows
    score_columns = {
        "record_number": windowed.position,
        "prediction": F.lag(forecast, 1, 0.0).over(windowed.window),
        "error": F.when(
            is_past_warmup, F.abs(lagged_prediction - lagged_measurement)
        ).otherwise(0.0),
        "anomaly": F.when(is_past_warmup, F.col("raw_score")).otherwise(0.0),
        "prediction_next": forecast,
    }
    return windowed.own(windowed.rows.withColumns(score_columns))
