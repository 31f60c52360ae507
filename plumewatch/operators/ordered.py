"""Skew-aware window functions over each key's ordered rows, with hot keys split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from plumewatch.operators.skew import OVERLAP_COLUMN, SLICE_COLUMN, SkewProfile
from plumewatch.session import broadcast_if_small


class WindowedRows:
    """Rows prepared for skew-aware window functions.

    Apply functions over `window` to `rows`, then call `own` to drop overlap rows. Frames may span
    `before` preceding and `after` following rows. `position` is the zero-based row index within a key
    and `length` is the key's row count. `order` must be non-null and unique within a key.

    Without hot keys this is a plain window per key. A hot key is split into slices that run in
    parallel after the same single shuffle. Each slice gets its starting offset from a broadcast of the
    slice sizes, and includes overlap rows copied from neighbouring slices to complete its frames.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str] = ("device_id",),
        order: Sequence[str] = ("seq",),
        before: int = 0,
        after: int = 0,
        census: SkewProfile | None = None,
    ) -> None:
        self.census = census or SkewProfile.take(rows, keys)
        self.keys = list(keys)
        self.group = [*keys, SLICE_COLUMN] if self.census.hot else self.keys
        self.window = Window.partitionBy(*self.group).orderBy(*order)
        self.rows = rows
        self.position = F.row_number().over(self.window).cast("bigint") - 1
        self.length = F.count("*").over(
            self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        self._borrows = bool(self.census.hot and (before or after))
        if self.census.hot:
            self._split(order, before, after)

    def own(self, rows: DataFrame) -> DataFrame:
        """Drop overlap rows. Call this after all window functions have been applied."""
        return rows.filter(f"{OVERLAP_COLUMN} = 0") if self._borrows else rows

    def with_running_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum of `value` per key, ignoring nulls and continuing across slices."""
        running_max = F.max(value).over(
            self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        if not self.census.hot:
            return rows.withColumn(name, running_max)
        slice_maxima = self._hot_slices(rows).agg(F.max(value).alias("peak"))
        joined = self._with_summary(
            rows.withColumn(name, running_max),
            slice_maxima,
            f"max(peak) {self._earlier} AS _carried",
        )
        return joined.withColumn(name, F.greatest(name, "_carried")).drop("_carried")

    def _split(self, order: Sequence[str], before: int, after: int) -> None:
        """Split hot keys into slices. Catalyst prunes the slice-size join if `position` and `length` are both unused."""
        sliced, _, self._n_slices = self.census.cut(
            self.rows, order, self.census.piece_rows, before, after
        )
        partition_by = "PARTITION BY " + ", ".join(f"_group.{key}" for key in self.keys)
        self._earlier = f"OVER ({partition_by} ORDER BY _group.{SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        overlap = F.col(OVERLAP_COLUMN) if self._borrows else F.lit(0)
        sizes = self._hot_slices(sliced).agg(
            F.count_if(overlap == 0).alias("own"),
            F.count_if(overlap == 1).alias("lead_in"),
        )
        offset = f"ifnull(sum(own) {self._earlier}, 0) - lead_in"
        length = f"sum(own) OVER ({partition_by})"
        self.rows = self._with_summary(
            sliced, sizes, f"{offset} AS _first", f"{length} AS _length"
        )
        self.position = self.position + F.ifnull("_first", F.lit(0))
        self.length = F.ifnull("_length", self.length)

    def _hot_slices(self, rows: DataFrame) -> GroupedData:
        return (
            rows.filter(self.census.is_hot)
            .withColumn("_group", F.struct(*self.group))
            .groupBy("_group")
        )

    def _with_summary(
        self, rows: DataFrame, slice_stats: DataFrame, *columns: str
    ) -> DataFrame:
        """Left-join summary columns computed per hot slice. The struct join key makes the join null-safe."""
        summary = broadcast_if_small(
            slice_stats.selectExpr("_group", *columns), self._n_slices
        )
        return rows.join(
            summary, F.struct(*self.group) == F.col("_group"), "left"
        ).drop("_group")


def with_record_number(
    rows: DataFrame,
    keys: Sequence[str] = ("device_id",),
    order: Sequence[str] = ("seq",),
    census: SkewProfile | None = None,
) -> DataFrame:
    """Add `record_number`, the zero-based row index within each key."""
    windowed = WindowedRows(rows, keys, order, census=census)
    return windowed.rows.select(*rows.columns, windowed.position.alias("record_number"))
