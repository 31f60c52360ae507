"""Cluster anomalies that are close in space and time, without an all-pairs comparison.

Rows are bucketed into a space-time grid fine enough that all rows in the same cell are linked.
Only neighbouring cells are compared, using one representative row and a bounding box per cell.
The few pairs that remain unresolved are subdivided into finer cells until they are resolved.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.functions.fields import is_flagged
from plumewatch.functions.times import epoch_micros
from plumewatch.operators.components import connected_components
from plumewatch.operators.skew import SkewProfile
from plumewatch.schema import ALERT_THRESHOLD
from plumewatch.sources.storage import materialize

EARTH_RADIUS_KM = 6371.0
AXES = "xyz"
# Lengths are in units of cell width. The linking distance is slightly larger than a cell's diagonal.
NEIGHBOUR_RADIUS_CELLS = 1.75
CELLS_PER_BLOCK_SIDE = 4
SUBDIVISION_FACTOR = 8
MAX_GRID_RESOLUTION = 2.0**36


def cluster_regional_events(
    scored: DataFrame,
    distance_km: float = 25.0,
    minutes: int = 60,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Assign each flagged row to an event: a connected component of flagged rows linked by space-time proximity."""
    max_gap_us = minutes * 60_000_000
    flagged = scored.filter(is_flagged(threshold)).withColumn(
        "at", F.expr(epoch_micros("event_time"))
    )
    time_bucket = F.expr(f"(at - pmod(at, {max_gap_us})) div {max_gap_us}").alias(
        "span"
    )
    df = materialize(
        flagged.select(
            "seq",
            "device_id",
            "event_time",
            "at",
            time_bucket,
            *_to_cartesian(distance_km),
        )
    )
    points = df.filter(F.isnotnull("x"))

    cells = materialize(_aggregate_cells(points, 0))
    components = connected_components(_find_linked_cells(points, cells, max_gap_us))
    labels = cells.join(components, "node", "left").select(
        "cell", F.coalesce("component", "node").alias("event")
    )

    df = df.select("seq", "device_id", "event_time", _cell_key(0).alias("cell"))
    labelled = SkewProfile.take(df, ["cell"]).join(df, labels, "seq")
    labelled = materialize(
        labelled.withColumn("event", F.coalesce("event", "seq")).drop("cell")
    )
    events = labelled.groupBy("event").agg(
        F.min("seq").alias("event_seq"),
        F.count("*").alias("n_readings"),
        F.count_distinct("device_id").alias("n_devices"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
    )
    return (
        SkewProfile.take(labelled, ["event"])
        .join(labelled, events, "seq")
        .drop("event", "event_time")
    )


def _to_cartesian(distance_km: float) -> list[Column]:
    """Return Cartesian coordinates that preserve great-circle distance ordering, or nulls for an invalid location."""
    radius = NEIGHBOUR_RADIUS_CELLS / (2 * math.sin(distance_km / EARTH_RADIUS_KM / 2))
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    is_valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [
        F.when(
            is_valid, F.rint(coord * radius * MAX_GRID_RESOLUTION) / MAX_GRID_RESOLUTION
        ).alias(axis)
        for axis, coord in zip(AXES, unit_vector)
    ]


def _cell_key(level: int) -> Column:
    return F.struct(
        "span",
        *(
            F.floor(F.col(axis) * SUBDIVISION_FACTOR**level).alias(axis)
            for axis in AXES
        ),
    )


def _aggregate_cells(points: DataFrame, level: int) -> DataFrame:
    """Return the minimum `seq`, bounding box, and earliest and latest point of each non-empty cell."""
    point = F.struct("at", *AXES)
    parent = [_cell_key(level - 1).alias("parent")] if level else []
    return points.groupBy(*parent, _cell_key(level).alias("cell")).agg(
        F.min("seq").alias("node"),
        F.struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
    )


def _pair_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell with the cells of all 64-cell blocks within linking distance, in the same or next time bucket."""
    probes = cells.selectExpr(
        "struct(*) AS one", "explode(array(cell.span, cell.span + 1)) AS span"
    )
    for axis in AXES:
        lower = F.col(f"one.low.{axis}") - NEIGHBOUR_RADIUS_CELLS
        upper = F.col(f"one.high.{axis}") + NEIGHBOUR_RADIUS_CELLS
        block_range = F.sequence(
            F.floor(lower / CELLS_PER_BLOCK_SIDE), F.floor(upper / CELLS_PER_BLOCK_SIDE)
        )
        probes = probes.withColumn(axis, F.explode(block_range))
    block_keys = (
        F.floor(F.col(f"low.{axis}") / CELLS_PER_BLOCK_SIDE).alias(axis)
        for axis in AXES
    )
    cells_by_block = cells.select(
        F.struct("*").alias("other"), "cell.span", *block_keys
    )
    pairs = probes.join(cells_by_block, ["span", *AXES]).filter(
        "one.cell.span < span OR one.node < other.node"
    )
    return pairs.selectExpr("one.node AS a", "other.node AS b", "one", "other")


def _find_linked_cells(
    points: DataFrame, cells: DataFrame, max_gap_us: int
) -> DataFrame:
    """Return the edges `(a, b)` between top-level cells connected by at least one pair of linked rows."""
    point_dist_sq = " + ".join(
        f"pow(one.last.{axis} - other.first.{axis}, 2)" for axis in AXES
    )
    bbox_dist_sq = " + ".join(
        f"pow(greatest(one.low.{axis} - other.high.{axis}, other.low.{axis} - one.high.{axis}, 0), 2)"
        for axis in AXES
    )
    pairs, edges = _pair_neighbouring_cells(cells), []
    for level in count(1):
        candidates = pairs.filter(
            f"other.first.at - one.last.at <= {max_gap_us} AND {bbox_dist_sq} <= {NEIGHBOUR_RADIUS_CELLS**2}D"
        )
        evaluated = materialize(
            candidates.selectExpr(
                "a",
                "b",
                "one.cell AS in_a",
                "other.cell AS in_b",
                f"{point_dist_sq} <= {NEIGHBOUR_RADIUS_CELLS**2}D AS linked",
            )
        )
        edges.append(evaluated.filter("linked").select("a", "b"))
        unresolved = evaluated.filter("NOT linked").join(
            edges[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges)
        subcells = _aggregate_cells(points, level).select("parent", F.struct("*"))
        pairs = unresolved.join(subcells.toDF("in_a", "one"), "in_a").join(
            subcells.toDF("in_b", "other"), "in_b"
        )
