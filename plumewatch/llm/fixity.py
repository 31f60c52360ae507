"""Audit replicas of a WARC archive with Merkle trees (Merkle 1987).

Each leaf is the hash of one record's stored bytes. Above the leaves are two levels of ordered offset ranges, then files,
hash buckets of files (`SHELF`) and the root. Record boundaries come from the catalogue rather than the replica's bytes,
so one corrupt record cannot mask another. Replicas with equal root hashes are identical. Otherwise, the comparison
traverses only the mismatched subtrees to find the byte ranges that need repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.llm.frames import settle
from plumewatch.llm.warc import list_files, open_file
from plumewatch.session import get_task_count
from plumewatch.sources.storage import HadoopFileSystem

CATALOGUE = "catalogue"
ROOT, SHELF, FILE, LEAF = 0, 1, 2, 5
FAN_OUT = 16
SECTION_BYTES = 64 << 20
_READ_BYTES = 4 << 20
_RANGE_COLUMNS = ["file", "ordinal", "offset", "length"]


def audit_replicas(catalogue: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Return each replica's mismatches with the catalogue as `replica, file, ordinal, offset, length, problem`.

    Records are reported as `altered`, `truncated` or `missing`. Trailing bytes and uncatalogued files are `unexpected`.
    Intact replicas, including empty replicas of an empty archive, produce no rows. Catalogue rows are deduplicated,
    and rows with a null location field or hash are ignored.
    """
    if CATALOGUE in replicas:
        raise ValueError(f"no replica may be named {CATALOGUE}")
    catalogue_leaves = settle(
        catalogue.select(*_RANGE_COLUMNS, "sha256").dropna().distinct()
    )
    leaves = {CATALOGUE: catalogue_leaves} | {
        name: settle(hash_ranges(catalogue_leaves, path))
        for name, path in replicas.items()
    }
    tagged_leaves = (
        df.withColumn("replica", F.lit(name)) for name, df in leaves.items()
    )
    mismatches = find_mismatched_leaves(
        build_merkle_trees(reduce(DataFrame.unionByName, tagged_leaves)), len(leaves)
    )

    per_replica = mismatches.withColumn(
        "replica", F.explode(F.lit(list(replicas)).cast("array<string>"))
    )
    expected, actual = (
        F.try_element_at("versions", name)
        for name in (F.lit(CATALOGUE), F.col("replica"))
    )
    problem = (
        F.when(expected.isNull(), "unexpected")
        .when(actual.isNull(), "missing")
        .when(actual["length"] < expected["length"], "truncated")
        .otherwise("altered")
    )
    range_cols = (
        F.coalesce(expected, actual)[field].alias(field)
        for field in ("offset", "length")
    )
    failures = per_replica.filter(~expected.eqNullSafe(actual)).select(
        "replica", "node.*", *range_cols, problem.alias("problem")
    )
    return failures.withColumnsRenamed({"name": "file", "number": "ordinal"})


def hash_ranges(catalogue: DataFrame, replica_dir: str) -> DataFrame:
    """Compute a replica's leaves by hashing the available bytes of each catalogued range and any trailing file bytes."""
    spark = catalogue.sparkSession
    files = list_files(spark, replica_dir)
    uri = HadoopFileSystem(spark, replica_dir).uri(replica_dir)
    expected_ends = catalogue.groupBy("file").agg(
        (F.max("ordinal") + 1).alias("ordinal"),
        F.max(F.col("offset") + F.col("length")).alias("offset"),
    )
    trailing_ranges = (
        files.join(expected_ends, "file", "left")
        .fillna(0)
        .withColumn("length", F.col("size"))
    )
    ranges = (
        catalogue.select(*_RANGE_COLUMNS)
        .join(files, "file")
        .unionByName(trailing_ranges)
    )
    clipped_ranges = ranges.withColumn(
        "length", F.least("length", F.col("size") - F.col("offset"))
    ).filter("length > 0")
    sections = clipped_ranges.select(
        *_RANGE_COLUMNS, F.expr(f"offset div {SECTION_BYTES}").alias("section")
    )
    grouped = sections.repartition(get_task_count(spark), "file", "section").groupBy(
        "file", "section"
    )
    schema = "file string, ordinal long, offset long, length long, sha256 string"
    return grouped.applyInArrow(lambda section: _hash_section(section, uri), schema)


def build_merkle_trees(leaves: DataFrame) -> DataFrame:
    """Return all tree nodes per `replica`. A node's hash covers its children's names, ranges and hashes, in order."""
    node = F.struct(F.col("file").alias("name"), F.col("ordinal").alias("number"))
    nodes = leaves.select("replica", node.alias("node"), "offset", "length", "sha256")
    levels = []
    for level in range(LEAF, ROOT - 1, -1):
        levels.append(
            nodes.withColumns({"level": F.lit(level), "parent": _parent_node(level)})
        )
        children = F.sort_array(
            F.collect_list(F.struct("node", "offset", "length", "sha256"))
        )
        nodes = (
            levels[-1]
            .groupBy("replica", F.col("parent").alias("node"))
            .agg(
                F.min("offset").alias("offset"),
                F.sum("length").alias("length"),
                _hash_children(children).alias("sha256"),
            )
        )
    return settle(reduce(DataFrame.union, levels), "level")


def find_mismatched_leaves(trees: DataFrame, n_replicas: int) -> DataFrame:
    """Return the leaves that differ or are missing in any tree, as `node` and a `versions` map keyed by replica."""
    versions = F.map_from_entries(
        F.collect_list(F.struct("replica", F.struct("offset", "length", "sha256")))
    )
    is_mismatch = (F.size("versions") < n_replicas) | (
        F.size(F.array_distinct(F.map_values("versions"))) > 1
    )

    def find_mismatches(nodes: DataFrame) -> DataFrame:
        return nodes.groupBy("node").agg(versions.alias("versions")).filter(is_mismatch)

    frontier = find_mismatches(trees.filter(F.col("level") == ROOT))
    if frontier.isEmpty():
        return frontier
    for level in range(ROOT + 1, LEAF + 1):
        parents = frontier.select(F.col("node").alias("parent"))
        frontier = find_mismatches(
            trees.filter(F.col("level") == level).join(parents, "parent", "left_semi")
        )
    return frontier


def _parent_node(level: int) -> Column:
    name = F.col("node.name")
    number = F.lit(0).cast("long")
    if level > FILE + 1:
        number = F.expr(f"node.number div {FAN_OUT}")
    elif level == FILE:
        name = F.left(F.md5(name), F.lit(3))
    elif level < FILE:
        name = F.lit("")
    return F.struct(name.alias("name"), number.alias("number"))


def _hash_children(children: Column) -> Column:
    return F.sha2(F.to_json(children), 256)


def _hash_section(section: pa.Table, uri: str) -> pa.Table:
    """Hash each byte range in a file section, using large sequential reads regardless of record size."""
    ranges = section.select(_RANGE_COLUMNS).sort_by("offset")
    digests = []
    with open_file(uri, ranges["file"][0].as_py()) as stream:
        buffer_start, buffer = 0, memoryview(b"")
        for offset, length in zip(
            ranges["offset"].to_pylist(), ranges["length"].to_pylist()
        ):
            digest, end = hashlib.sha256(), offset + length
            while offset < end:
                if not buffer_start <= offset < buffer_start + len(buffer):
                    buffer_start, buffer = offset, memoryview(
                        stream.read_at(_READ_BYTES, offset)
                    )
                if not (chunk := buffer[offset - buffer_start : end - buffer_start]):
                    break
                digest.update(chunk)
                offset += len(chunk)
            digests.append(digest.hexdigest())
    return ranges.append_column("sha256", pa.array(digests))
