"""Anomaly likelihood (Ahmad, Lavin, Purdy and Agha 2017): compare a device's recent scores with its history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumewatch.functions.normal import normal_cdf
from plumewatch.operators.ordered import WindowedRows


def anomaly_likelihood(
    scored: DataFrame, long_window: int = 8000, short_window: int = 10
) -> DataFrame:
    """Compute the normal CDF of the short window's mean score, given the long window's mean and standard deviation.

    A sliding frame would cost O(`long_window`) per row. Instead, rows are partitioned into blocks of that
    length, so each window is a prefix of its own block plus a suffix of the previous one, both running sums.
    Scores are shifted by the first score in the row's block, which is always inside the window. This
    avoids catastrophic cancellation and gives constant scores a variance of exactly 0.
    """
    if not 0 < short_window < long_window:
        raise ValueError(
            "the short window must hold at least one row, and fewer than the long one"
        )
    windowed = WindowedRows(scored.select("seq", "device_id", "anomaly"))
    block_spec = "PARTITION BY device_id, block ORDER BY place"
    asc_window, desc_window = (
        f"OVER ({block_spec} {direction} ROWS UNBOUNDED PRECEDING)"
        for direction in ("ASC", "DESC")
    )
    full_window = f"OVER ({block_spec} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    block_start = f"block * {long_window}"
    powers = {"sum_1": "shifted", "sum_2": "shifted * shifted"}

    suffix_sums = (
        f"sum(if(place < {block_start}, {power}, 0)) {desc_window} AS tail_{name}"
        for name, power in powers.items()
    )
    window_sums = (
        f"sum(if(place < {block_start}, 0, {power})) {asc_window} "
        f"+ lag(tail_{name}, {long_window - 1}, 0) OVER ({block_spec}) AS {name}"
        for name, power in powers.items()
    )
    sum_sq_dev = "(sum_2 - sum_1 * sum_1 / n)"
    return (
        windowed.rows.withColumns(
            {"place": windowed.position, "last_place": windowed.length - 1}
        )
        .withColumn("own", F.expr(f"place div {long_window}"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(own, least(own + 1, last_place div {long_window})))"
            ),
        )
        .withColumn(
            "shifted",
            F.expr(
                f"anomaly - max(if(place = {block_start}, anomaly, NULL)) {full_window}"
            ),
        )
        .selectExpr("seq", "device_id", "block", "place", "shifted", *suffix_sums)
        .selectExpr(
            "*",
            *window_sums,
            f"avg(shifted) OVER ({block_spec} ROWS {short_window - 1} PRECEDING) AS recent",
        )
        .filter(f"place >= {block_start}")
        .withColumn("n", F.expr(f"least(place + 1, {long_window})"))
        .withColumn(
            "z",
            F.expr(
                f"if({sum_sq_dev} > 0, try_divide(recent - sum_1 / n, sqrt({sum_sq_dev} / (n - 1))), NULL)"
            ),
        )
        .selectExpr(
            "seq", "device_id", f"ifnull({normal_cdf('z')}, 0.5D) AS likelihood"
        )
    )
